"""Tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table of a folder."""
    return spark.read.parquet(table_path(folder, name))


def stream_path(path: str) -> str:
    """A path a file stream can watch.

    A file stream source needs a directory or a glob.  Bracketing the last
    character turns a path to a single file into a glob matching only it.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
