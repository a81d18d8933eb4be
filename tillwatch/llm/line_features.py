"""Line-level features for the quality model: character composition and word repetition."""

from collections.abc import Sequence
from string import ascii_uppercase, digits
from typing import NamedTuple

import numpy as np

from tillwatch.llm.texts import Words, run_starts

# Byte classes counted per line. Other bytes, such as lowercase letters and spaces, are not counted.
_BYTE_CLASSES = {
    "line feed": b"\n",
    "capital": ascii_uppercase.encode(),
    "digit": digits.encode(),
    "full stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+@^`~",
    "layout": b"/<=>[\\]_{|}",
    "beyond ASCII": bytes(range(0xC0, 0x100)),
}
_BYTE_CLASS_CODES = {name: code for code, name in enumerate(_BYTE_CLASSES, 1)}
_BYTE_TO_CLASS_CODE = bytes(
    sum(
        _BYTE_CLASS_CODES[name]
        for name, members in _BYTE_CLASSES.items()
        if value in members
    )
    for value in range(256)
)
FEATURES = (
    *list(_BYTE_CLASSES)[1:],
    "same as previous word",
    "same as any earlier word",
    "short word",
    "word length",
    "word count",
    "opens with a capital",
    "ends with a full stop",
)
FEATURE_COUNT = len(FEATURES)


class LineFeatures(NamedTuple):
    """Features of the non-blank lines in a batch of texts; text ``i`` has ``counts[i]`` lines."""

    features: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def extract_line_features(texts: Sequence[bytes]) -> LineFeatures:
    """Compute the features (scaled to roughly [0, 1]) and byte length of each non-blank line."""
    words = Words(texts)
    codes = np.frombuffer(words.original.translate(_BYTE_TO_CLASS_CODE), dtype=np.uint8)
    classified_offsets = np.flatnonzero(codes != 0)
    is_newline = codes[classified_offsets] == _BYTE_CLASS_CODES["line feed"]
    word_bounds = np.searchsorted(words.starts, classified_offsets[is_newline])
    nonblank_lines = np.flatnonzero(np.diff(word_bounds))
    first_word = word_bounds[nonblank_lines]
    last_word = word_bounds[nonblank_lines + 1] - 1
    word_count = last_word - first_word + 1
    line_ends = words.starts[last_word] + words.lengths[last_word]
    lengths = line_ends - words.starts[first_word]

    num_classes = len(_BYTE_CLASS_CODES) + 1
    bins = (np.cumsum(is_newline) - 1) * num_classes + codes[classified_offsets]
    class_counts = np.bincount(bins, minlength=len(word_bounds) * num_classes).reshape(
        -1, num_classes
    )[nonblank_lines, 2:]

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, first_word, dtype=np.int64) / word_count

    line_ids = np.repeat(np.arange(len(nonblank_lines), dtype=np.uint64), word_count)
    line_word_keys = line_ids << 32 | words.hashes() >> 32
    features = np.column_stack(
        [
            np.sqrt(class_counts / lengths[:, None]),
            1 - mean_per_line(run_starts(line_word_keys)),
            1 - mean_per_line(run_starts(np.sort(line_word_keys))),
            mean_per_line(words.lengths <= 3),
            np.log(mean_per_line(words.lengths)) / 3,
            np.log(word_count) / 6,
            codes[words.starts[first_word]] == _BYTE_CLASS_CODES["capital"],
            codes[line_ends - 1] == _BYTE_CLASS_CODES["full stop"],
        ]
    )
    line_counts = np.diff(
        np.searchsorted(first_word, words.firsts), append=len(first_word)
    )
    return LineFeatures(features.astype(np.float32), lengths, line_counts)
