"""Archiving decoded position batches as JSON lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vialake import schemas
from vialake.session import run_folder
from vialake.sources.archive import archive_json, read_archive
from vialake.sources.tables import read_table


def archive_positions_json_from_tables(
    spark: SparkSession, folder: str, name: str = "positions", written_at: dt.datetime | None = None
) -> DataFrame:
    """Archive every landed position as one batch and return the archive read back.

    ``written_at`` defaults to the time of the call, to the second (UTC).
    """
    root = run_folder(spark, "archive_positions_json")
    when = written_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    archive_json(read_table(spark, folder, "landed_positions"), root, "landing", name, when)
    return read_archive(spark, root, "landing", schemas.LANDING_COLUMNS)
