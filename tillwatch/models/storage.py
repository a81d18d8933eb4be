"""Model persistence: a directory with one Parquet table per part and a manifest written last."""

import json
import uuid
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.clock import utc_now
from tillwatch.operators.lookup import Lookup
from tillwatch.session import run_concurrently
from tillwatch.sources.folders import Folder
from tillwatch.vocabulary import SERIES_KEY


class NotFittedError(RuntimeError):
    """Raised when scoring is requested but no model has been fitted."""


def new_version() -> str:
    """Generate a unique model version that sorts chronologically."""
    return f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def save_parts(
    spark: SparkSession,
    path: str,
    parts: Mapping[str, DataFrame | pa.Table],
    manifest: Mapping,
) -> None:
    """Write a model to a new directory. Fixed-size parts are passed as Arrow tables."""

    def write_part(name: str, part: DataFrame | pa.Table) -> None:
        df = (
            part
            if isinstance(part, DataFrame)
            else spark.createDataFrame(part).coalesce(1)
        )
        df.write.parquet(f"{path}/{name}")

    run_concurrently(
        spark, (partial(write_part, name, part) for name, part in parts.items())
    )
    write_part("manifest", pa.table({"json": [json.dumps(manifest)]}))


def load_manifest(spark: SparkSession, path: str) -> dict:
    """Load the manifest of a fully saved model, or raise ``NotFittedError`` if it is missing."""
    if not Folder(spark, path).exists("manifest"):
        raise NotFittedError(f"no fitted model at {path}")
    return json.loads(
        spark.read.schema("json STRING").parquet(f"{path}/manifest").first().json
    )


def save_with_scaling(path: str, scaling: Lookup, **models: pa.Table) -> None:
    """Save the scaling parameters along with any individual models fitted on the scaled features."""
    parts = {"scaling": scaling.table, **models}
    save_parts(scaling.table.sparkSession, path, parts, {"version": new_version()})


def load_scaling(spark: SparkSession, path: str) -> Lookup:
    """Load the feature scaling parameters saved with a model."""
    return Lookup(load_part(spark, path, "scaling"), SERIES_KEY)


def load_part(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table of a saved model."""
    return spark.read.parquet(f"{path}/{name}")
