"""JSON archive of position batches, filed by write date and batch name."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def archive_folder(root: str, layer: str) -> str:
    return f"{root.rstrip('/')}/{layer}/data"


def archive_json(df: DataFrame, root: str, layer: str, name: str, written_at: dt.datetime) -> str:
    """Append ``df`` as JSON lines under ``root/layer/data/date=…/batch=…``.

    ``date`` is the write time as ``yyyy-MM-dd`` and ``batch`` is
    ``<name>_<yyyyMMddHHmmss>`` of the write time; the event time plays no
    part.  Appending never touches earlier batches.  Returns the folder.
    """
    folder = archive_folder(root, layer)
    stamped = df.withColumn("date", F.lit(written_at.strftime("%Y-%m-%d"))).withColumn(
        "batch", F.lit(f"{name}_{written_at.strftime('%Y%m%d%H%M%S')}")
    )
    stamped.write.mode("append").partitionBy("date", "batch").json(folder)
    return folder


def read_archive(spark: SparkSession, root: str, layer: str, columns: list[str]) -> DataFrame:
    """Read an archive back with every column, ``date`` and ``batch`` as text."""
    names = [*columns, "date", "batch"]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in names])
    return spark.read.schema(schema).json(archive_folder(root, layer)).select(*names)
