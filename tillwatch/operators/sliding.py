"""Rolling means and standard deviations of numeric columns.

Running totals would lose precision after one large value, so each frame is summed from scratch.
A Spark window does that row by row; this module vectorizes it over each Arrow batch.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.types import DoubleType, StructField, StructType

from tillwatch.functions.frames import trailing_row_count


def _sliding_moments(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and sample standard deviation (Welford, 1962) of each trailing frame.

    One frame ends at each of the last ``len(lengths)`` values.
    """
    frame_starts = np.arange(len(values) - len(lengths), len(values)) + 1 - lengths
    total, mean, m2 = np.zeros((3, len(lengths)))
    for step in range(lengths.max(initial=0)):
        value = values.take(frame_starts + step, mode="clip")
        exhausted = np.flatnonzero(lengths <= step)
        delta = value - mean
        value[exhausted] = delta[exhausted] = 0
        mean_update = delta / (step + 1)
        total += value
        mean += mean_update
        m2 += delta * (delta - mean_update)
    return total / lengths, np.sqrt(m2 / np.maximum(lengths - 1, 1))


class SlidingMoments(NamedTuple):
    """Sample standard deviations and means over a row and up to ``frame_rows - 1`` preceding rows.

    ``deviations`` and ``means`` map output names to source columns, which must not contain nulls.
    A single-row frame has a standard deviation of 0.
    """

    frame_rows: int
    deviations: Mapping[str, str]
    means: Mapping[str, str]

    def added_to(self, df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
        """Add the rolling statistics to ``df``. ``time_col`` must be unique within each key."""
        frame_rows, deviations, means = self

        def append_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffers = dict.fromkeys(
                [*means.values(), *deviations.values()], np.empty(0)
            )
            for batch in batches:
                lengths = batch["_length"].to_numpy()
                mean_by_col = {}
                std_by_col = {}
                for source_col, previous in buffers.items():
                    buffers[source_col] = np.append(
                        previous[-frame_rows:], batch[source_col].to_numpy()
                    )
                    mean_by_col[source_col], std_by_col[source_col] = _sliding_moments(
                        buffers[source_col], lengths
                    )
                for col_mapping, stats in (
                    (means, mean_by_col),
                    (deviations, std_by_col),
                ):
                    for output_col, source_col in col_mapping.items():
                        batch = batch.append_column(
                            output_col, pa.array(stats[source_col])
                        )
                yield batch.drop_columns("_length")

        frame_length = trailing_row_count(
            Window.partitionBy(*keys).orderBy(time_col), frame_rows
        )
        moment_fields = [
            StructField(name, DoubleType()) for name in (*means, *deviations)
        ]
        return (
            df.withColumn("_length", frame_length)
            .sortWithinPartitions(*keys, time_col)
            .mapInArrow(
                append_moments, StructType([*df.schema.toNullable(), *moment_fields])
            )
        )
