"""Best-fit packing (Ding et al., 2024): build training sequences, splitting only long documents.

Documents are tokenised once and split into pieces. Only the histogram of piece lengths is collected
to the driver, where ``configurations`` plans how many sequences use each combination of lengths.
The plan is a list of *slots*, each for a run of equal-length pieces, and a piece is mapped to its
slot by its row number in length order. This spreads frequent lengths and heavily duplicated rows
over many tasks, avoiding skew.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from tillwatch.llm.configurations import Configuration, plan_sequences
from tillwatch.llm.texts import (
    iter_text_chunks,
    lengths_to_offsets,
    text_bytes,
    get_column_type,
)
from tillwatch.llm.token_ids import read_tokenizer, shared_encoder
from tillwatch.operators.ordered import with_row_numbers
from tillwatch.session import checkpoint

_PIECE_SCHEMA = pa.schema(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)


@dataclass(frozen=True)
class PackingSettings:
    """Sequences hold up to ``capacity`` tokens, and ``end_id`` is appended to every document.

    ``tokenizer`` is a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR variable. Only
    the driver reads it.
    """

    tokenizer: str
    tokenizer_dir: str | None = None
    capacity: int = 2048
    end_id: int = 0


def split_into_pieces(docs: DataFrame, settings: PackingSettings) -> DataFrame:
    """Tokenise documents into pieces: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian uint32 token ids, and ``start`` is their token offset in the
    document. Only documents that exceed the capacity are split, and only the first piece may be
    shorter than the capacity. Null text is treated as empty and yields one piece with the end id;
    invalid UTF-8 is decoded as replacement characters. Duplicate rows and rows with a null id are
    processed like any other, and other columns are not read.
    """
    # Safe to broadcast: the vocabulary has a fixed size of a few megabytes.
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(settings.tokenizer, settings.tokenizer_dir)
    )

    def encode_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(broadcast_tokenizer.value)
        for batch, texts in iter_text_chunks(batches):
            row_indices, pieces = [], []
            for row_idx, text in enumerate(texts):
                ids = encoder.encode(text.decode(errors="replace"), settings.end_id)
                ends = range(len(ids), 0, -settings.capacity)[::-1]
                for piece_idx, (start, end) in enumerate(pairwise([0, *ends])):
                    row_indices.append(row_idx)
                    pieces.append(
                        (piece_idx, start, end - start, ids[start:end].tobytes())
                    )
            piece_batch = pa.record_batch(
                list(map(list, zip(*pieces))), schema=_PIECE_SCHEMA
            )
            yield piece_batch.add_column(0, "doc_id", batch["doc_id"].take(row_indices))

    schema = f"doc_id {get_column_type(docs, 'doc_id')}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", text_bytes()).mapInArrow(encode_and_split, schema)


class _Slots(NamedTuple):
    """Each slot assigns ``copies`` adjacent pieces to every sequence in a contiguous range."""

    first_place: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(cls, plan: Counter[Configuration]) -> "_Slots":
        slots, sequence_id = [], 0
        for configuration, count in sorted(plan.items(), reverse=True):
            offset = 0
            for length, copies in configuration:
                slots.append((length, sequence_id, offset, copies, count))
                offset += length * copies
            sequence_id += count
        _, sequence_ids, offsets, copies, count = (
            np.array(sorted(slots), np.int64).reshape(-1, 5).T
        )
        return cls(
            lengths_to_offsets(copies * count)[:-1], sequence_ids, offsets, copies
        )

    def locate(self, row_numbers: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """Return each piece's sequence id and offset, given its row number in length order."""
        slot = np.searchsorted(self.first_place, row_numbers, side="right") - 1
        sequence_idx, copy_idx = np.divmod(
            row_numbers - self.first_place[slot], self.copies[slot]
        )
        return [
            self.first_sequence[slot] + sequence_idx,
            self.offset[slot] + copy_idx * lengths,
        ]


def _count_pieces_by_length(pieces: DataFrame, capacity: int) -> np.ndarray:
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for n_tokens, count in pieces.groupBy(length).count().collect():
        histogram[n_tokens] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both gapless from 0, to ``split_into_pieces`` output.

    Other columns are preserved, so drop ``ids`` first if only the layout is needed. Equal-length
    pieces are assigned to slots in order of ``doc_id`` and ``piece``. Empty input returns no rows.
    The number of sequences is logged along with a proven lower bound.
    """
    rows = pieces.select("length", "doc_id", "piece", struct("*").alias("row"))
    # ``copy`` is a tiebreaker for duplicate rows, so that sorting them is spread over many tasks.
    checkpointed = checkpoint(rows.withColumn("copy", monotonically_increasing_id()))
    slots = _Slots.of(plan_sequences(_count_pieces_by_length(checkpointed, capacity)))

    @arrow_udf("sequence_id long, offset long")
    def locate_pieces(row_numbers: pa.Array, lengths: pa.Array) -> pa.Array:
        columns = slots.locate(row_numbers.to_numpy(), lengths.to_numpy())
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    location = col("spot")
    return (
        with_row_numbers(
            checkpointed, "place", ["length", "doc_id", "piece", "copy"], start=0
        )
        .select("row", locate_pieces("place", "length").alias("spot"))
        .withColumn("row", col("row").withField("sequence_id", location.sequence_id))
        .withColumn("row", col("row").withField("offset", location.offset))
        .select("row.*")
    )


def pack_sequences(docs: DataFrame, settings: PackingSettings) -> DataFrame:
    """Build training sequences: ``sequence_id``, the packed ``ids``, and the ordered ``pieces``.

    Each piece records its ``offset``, ``length``, ``doc_id`` and ``start``, for attention masks.
    """
    assigned = assign_pieces_to_sequences(
        split_into_pieces(docs, settings), settings.capacity
    )
    # The collected list is bounded: a sequence has at most ``capacity`` pieces.
    pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    return (
        assigned.groupBy("sequence_id")
        .agg(pieces.alias("held"))
        .select(
            "sequence_id",
            aggregate("held.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("held", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )
