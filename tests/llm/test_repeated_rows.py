"""Tests for rows without unique IDs: heavily duplicated rows and distinct texts with null IDs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, md5, spark_partition_id

from tests.llm.corpora import documents, make_prose, table
from tillwatch.llm.decontamination import drop_contaminated, find_contamination
from tillwatch.llm.mixing import mix_sources
from tillwatch.llm.substrings import remove_repeats
from tillwatch.llm.urls import classify_urls

BENCHMARK_SCHEMA = "item_id long, text string"
RULE_SCHEMA = "pattern string, rarest string, support long, confidence double"
DUPLICATE_COUNT = 900
TEXT = make_prose(0, 90)


@pytest.fixture
def shuffled_joins(spark):
    """Disable auto-broadcast joins and AQE (no partition coalescing) to mimic large-table plans."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def crowded(spark, shuffled_joins):
    rows = [(None, "web", TEXT)] * DUPLICATE_COUNT + [
        (n, "web", make_prose(n, 90)) for n in range(1, 61)
    ]
    return table(spark, "doc_id long, source string, text string", rows, partitions=8)


def assert_duplicates_not_skewed(df, id_column: str, predicate: str):
    """Assert that duplicates are retained, not skewed, and the only rows matching ``predicate``."""
    rows = df.select(id_column, expr(predicate), spark_partition_id()).collect()
    assert len(rows) == DUPLICATE_COUNT + 60
    assert all(matches == (row_id is None) for row_id, matches, _ in rows)
    partition_counts = Counter(
        partition_id for row_id, _, partition_id in rows if row_id is None
    )
    assert max(partition_counts.values()) < 0.6 * DUPLICATE_COUNT


def test_find_contamination_avoids_skew_on_duplicate_rows(spark, crowded):
    contamination_df = find_contamination(
        crowded, table(spark, BENCHMARK_SCHEMA, [(1, TEXT)])
    )
    assert_duplicates_not_skewed(
        contamination_df, "doc_id", "item_ids = array(1L) AND size(spans) = 1"
    )


def test_remove_repeats_avoids_skew_on_duplicate_rows(crowded):
    assert_duplicates_not_skewed(remove_repeats(crowded), "doc_id", "length(kept) = 0")


def test_mix_sources_avoids_skew_on_duplicate_rows(crowded):
    assert_duplicates_not_skewed(
        mix_sources(crowded), "doc_id", f"text = '{TEXT}' AND n_tokens = 90"
    )


def test_classify_urls_avoids_skew_on_duplicate_urls(spark, crowded):
    pages_df = crowded.selectExpr(
        "doc_id AS page_id", "'x://a/' || nvl(string(doc_id), 'bet') AS url"
    )
    rules_df = table(spark, RULE_SCHEMA, [("path:bet", "path:bet", 10, 1.0)])
    assert_duplicates_not_skewed(
        classify_urls(pages_df, rules_df), "page_id", "verdict = 'block'"
    )


def test_texts_with_null_ids_remain_distinct_on_hash_collision(spark):
    texts_df = spark.range(400_000).select(md5(col("id").cast("string")).alias("text"))
    hash_groups_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("a"), F.max("text").alias("b")
    )
    _, contaminated_text, clean_text = hash_groups_df.filter("a != b").first()
    docs_df = documents(spark, [(None, contaminated_text), (None, clean_text)])
    filtered_df = drop_contaminated(
        docs_df, table(spark, BENCHMARK_SCHEMA, [(1, contaminated_text)])
    )
    assert [row.text for row in filtered_df.collect()] == [clean_text]
