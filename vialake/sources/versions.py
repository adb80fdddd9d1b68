"""Tables that are replaced as a whole: every version in a folder of its own, named when complete.

``<path>/versions/<version>`` holds a version's files and ``<path>/published`` one
row for each complete version.  That row is a single small file, which appears at
once or not at all, so a reader finds either the version before or the new one,
wherever a writer stopped.  A reader that has begun keeps its files.  One writer
at a time; versions that nobody reads any more can be deleted from outside.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PUBLISHED = "number long, version string, published_at timestamp"


def read_if_there(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet files at ``path`` under ``schema``, or None if there is no such path."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    there = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(place)
    return spark.read.schema(schema).parquet(path) if there else None


def _newest(spark: SparkSession, path: str):
    published = read_if_there(spark, f"{path}/published", _PUBLISHED)
    return published.orderBy(F.desc("number"), F.desc("published_at")).first() if published is not None else None


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version, or None if nothing was ever published."""
    newest = _newest(spark, path.rstrip("/"))
    return f"{path.rstrip('/')}/versions/{newest['version']}" if newest else None


def publish_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version below ``path`` and make it the current one; returns its folder."""
    spark, path = df.sparkSession, path.rstrip("/")
    newest = _newest(spark, path)
    version = uuid.uuid4().hex
    df.write.parquet(f"{path}/versions/{version}")
    row = spark.range(1).select(
        F.lit((newest["number"] if newest else 0) + 1).cast("long").alias("number"),
        F.lit(version).alias("version"),
        F.current_timestamp().alias("published_at"),
    )
    row.coalesce(1).write.mode("append").parquet(f"{path}/published")
    return f"{path}/versions/{version}"
