"""The locality dimension: a small snapshot, replaced whole on each build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vialake import schemas
from vialake.sources.versions import current_version, publish_version


def read_localities(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest complete snapshot at ``path``, or the plain Parquet files there, under the declared schema."""
    return spark.read.schema(schemas.LOCALITIES).parquet(current_version(spark, path) or path)


def write_localities(df: DataFrame, path: str) -> None:
    """Publish a new snapshot; readers find the one before until the new one is complete."""
    publish_version(df.select(*schemas.LOCALITIES.fieldNames()), path)
