"""Tests that means from stored sums match raw-count means and aggregate known statuses only once."""

from tests.support import count, make_input_df, collect_sorted_rows, make_normal_traffic
from tillwatch.operators import pivots


def test_only_unknown_statuses_are_aggregated_twice(spark, monkeypatch):
    first_batch = [
        *make_normal_traffic(1, range(50)),
        count(1, 3, "held", 4),
        count(2, 0, "held", 1),
    ]
    second_batch = [
        *make_normal_traffic(1, range(2, 9)),
        count(1, 3, "held", 7),
        count(1, 3, "voided", 2),
    ]
    second_batch += [count(1, 4, None, 5), count(1, 4, "denied", None)]
    first_df, second_df = (
        make_input_df(spark, "status_counts", rows)
        for rows in (first_batch, second_batch)
    )
    sums_df = pivots.timestamp_sums(first_df).union(pivots.timestamp_sums(second_df))
    row_counts = []
    original_means_of_sums = pivots.means_of_sums

    def means_of_sums_spy(df):
        row_counts.append(df.count())
        return original_means_of_sums(df)

    monkeypatch.setattr(pivots, "means_of_sums", means_of_sums_spy)

    expected_df = pivots.mean_pivot_with_total(first_df.union(second_df))
    assert collect_sorted_rows(
        pivots.mean_pivot_from_sums(sums_df)
    ) == collect_sorted_rows(expected_df)
    assert row_counts == [4]
