"""Rolling sums and means of integers, at a cost independent of the window frame size.

Spark recomputes a sliding frame for every row, but updates an unbounded-preceding frame
incrementally. These helpers therefore subtract two running totals, which is exact for integers.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, lit, row_number


def trailing_sum(count_col: str, window: WindowSpec, frame_size: int) -> Column:
    """Return the sum over the current row and up to ``frame_size - 1`` preceding rows."""
    running_total = F.sum(count_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    lagged_total = F.sum(count_col).over(
        window.rowsBetween(Window.unboundedPreceding, -frame_size)
    )
    return running_total - coalesce(lagged_total, lit(0))


def trailing_row_count(window: WindowSpec, frame_size: int) -> Column:
    """Return the number of rows in the trailing frame, at most ``frame_size``."""
    return least(row_number().over(window), lit(frame_size))


def trailing_mean(count_col: str, window: WindowSpec, frame_size: int) -> Column:
    """Return the mean over the current row and up to ``frame_size - 1`` preceding rows."""
    return trailing_sum(count_col, window, frame_size) / trailing_row_count(
        window, frame_size
    )
