"""Encode texts of any length as token ids using a ``tokenizers`` definition file."""

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
SECTION_CHARS = 2**14

# Pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Under that pattern, a space after a visible ASCII character always starts a new token.
_SAFE_SPLIT_PATTERN = re.compile("(?<=[!-~]) ")


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read a tokenizer definition. ``directory`` defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Check whether encoding depends only on ``BYTE_LEVEL_SPLIT`` and BPE merges in token id order."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        definition.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or "merges" not in model
        or any(map(model.get, unsupported_options))
        or any(
            " " in token["content"] or token["rstrip"]
            for token in definition["added_tokens"]
        )
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(set(merged_ids))


def _byte_ranks(
    vocabulary: dict[str, int], added_tokens: list[str]
) -> dict[bytes, int]:
    """Map each token's raw bytes to its rank, excluding added tokens.

    Byte-level vocabularies represent space and non-printable bytes as code points from 256 upward.
    """
    escaped_bytes = [
        value for value in range(256) if value == 32 or not chr(value).isprintable()
    ]
    codepoint_to_byte = dict(enumerate(escaped_bytes, 256))
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token not in added_tokens
    }


def _split_sections(text: str) -> Iterator[str]:
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + SECTION_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class Encoder:
    """Encodes whole texts without adding special tokens, padding or truncating.

    For plain byte-level BPE, text is encoded in sections with ``tiktoken``, which produces the
    same ids four times as fast. Oversized sections, sections containing an added token, and all
    other tokenizer types fall back to ``tokenizers``.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        config = json.loads(definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._merger = None
        if _is_plain_byte_bpe(config):
            ranks = _byte_ranks(config["model"]["vocab"], self._added)
            self._merger = tiktoken.Encoding(
                "merges",
                pat_str=BYTE_LEVEL_SPLIT,
                mergeable_ranks=ranks,
                special_tokens={},
            )

    def _in_full(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str, eos_id: int) -> np.ndarray:
        """Encode ``text`` as token ids and append ``eos_id``."""
        if self._merger is None:
            return np.array([*self._in_full(text), eos_id], ID_TYPE)
        ids = array("I")
        for section in _split_sections(text):
            needs_fallback = len(section) > 2 * SECTION_CHARS or any(
                map(section.count, self._added)
            )
            encode = self._in_full if needs_fallback else self._merger.encode_ordinary
            ids.fromlist(encode(section))
        ids.append(eos_id)
        return np.asarray(ids, ID_TYPE)


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return a cached encoder, so tasks in the same process load the tokenizer only once."""
    return Encoder(definition)
