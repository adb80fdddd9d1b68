"""Intermediate tables shared by the jobs of this package."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from vialake.session import run_folder, settings

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Whole texts that a Python worker gets at a time; each batch is held by Spark and by the worker.
TEXTS_AT_ONCE = 1_000


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Session settings for jobs that hand whole texts to Python workers; a smaller limit of the session stays."""
    usual = int(spark.conf.get(_BATCH_ROWS))
    return settings(spark, {_BATCH_ROWS: str(min(usual, TEXTS_AT_ONCE) if usual > 0 else TEXTS_AT_ONCE)})


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share, and read it back.

    What follows reads the files, so a lost executor costs its running tasks
    only and nothing above is computed twice.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
