"""Tests that the fast paths for rounding and parsing verdict numbers match the general paths."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillwatch.functions import json_text, numbers


def test_extract_doubles_matches_json_parser(spark):
    # Synthetic inputs, many of them deliberately malformed.
    values = '0.5 1.0E-4 1.5E99 1.0E400 -0.0 -2.5 7 01.5 1. .5 1.0E null NaN true [1.5] "1.5"'
    payloads = [
        f'{{"a":{value},"b":0.12345678901234567891}}' for value in values.split()
    ]
    payloads += [
        f'{{"a":1.5,"b":2.5}}{suffix}' for suffix in ("", "\n", "x", "}", ",{}")
    ]
    payloads += [
        '{"b":1.5,"a":2.5}',
        '{"a":1.5}',
        '{"a":1.5,"b":2.5,"a":3.5}',
        "{}",
        "",
        None,
    ]
    df = spark.createDataFrame(pa.table({"text": payloads}))
    actual_df = df.withColumn("it", json_text.extract_doubles("text", ["a", "b"]))
    parsed_df = df.withColumn("it", json_text.parse_object_fields("text", ["a", "b"]))

    expected_df = parsed_df.select(
        "text", *(json_text.variant_to_double(f"it.{key}") for key in "ab")
    )
    assert collect_sorted_rows(
        actual_df, "text", "it[0]", "it[1]"
    ) == collect_sorted_rows(expected_df)


def test_rounding_matches_spark_round_at_and_near_midpoints(spark):
    midpoints = (np.arange(-3000, 3000) * 977 + 0.5) / 1e4
    random_values = np.random.default_rng(0).normal(size=6000) * 10.0 ** (
        np.arange(6000) % 30 - 8
    )
    near_midpoints = [
        np.nextafter(midpoints, direction) for direction in (-np.inf, np.inf)
    ]
    edge_cases = [0.0, -0.0, 1e308, np.nan, np.inf, -np.inf, None]
    df = spark.createDataFrame(
        pa.table(
            {
                "x": [
                    *np.concatenate([midpoints, random_values, *near_midpoints]),
                    *edge_cases,
                ]
            }
        )
    )

    actual = numbers.round_like_spark("x", 4)
    expected = F.round("x", 4)
    assert df.filter(
        ~actual.cast("string").eqNullSafe(expected.cast("string"))
    ).isEmpty()
