"""Position events: decoding topic records and encoding them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialake import schemas


def decode_positions(records: DataFrame, carry: list | None = None) -> DataFrame:
    """Topic records to landing rows: ``key`` plus the six event fields as text.

    One row per record.  Field names match exactly and case-sensitively;
    extra fields are ignored; a JSON number keeps Spark's shortest
    round-trip text (``1e-05`` becomes ``1.0E-5``).  A value that is null or
    not a JSON object gives six nulls and keeps its key.  Topic metadata is
    dropped but for the columns in ``carry``.  Stateless, so it runs unchanged
    on a stream.
    """
    event = F.from_json(F.col("value").cast("string"), schemas.EVENT)
    return records.select(
        F.col("key").cast("string").alias("key"),
        *[event[f].alias(f) for f in schemas.EVENT_FIELDS],
        *(carry or []),
    )


def key_to_trip_id(df: DataFrame) -> DataFrame:
    """Rename the record key to ``trip_id``."""
    return df.withColumnRenamed("key", "trip_id")


def format_event_fields(df: DataFrame, ts_col: str = "event_ts", pct_col: str = "progress_pct") -> DataFrame:
    """Zone-less event time in whole seconds as ``yyyy-MM-dd HH:mm:ss`` text and progress as ``"<n>%"``."""
    # A cast to text knows no zone; date_format would take the session's.
    return df.withColumn("data_timestamp", F.col(ts_col).cast("timestamp_ntz").cast("string").substr(1, 19)).withColumn(
        "progress", F.concat(F.col(pct_col).cast("string"), F.lit("%"))
    )


def encode_positions(events: DataFrame, key_col: str = "trip_id", carry: list | None = None) -> DataFrame:
    """Events to topic records: the trip id as key, a six-field JSON object as value.

    Coordinates stay JSON numbers; nulls are written as JSON null, never
    left out.  Columns in ``carry`` (such as a sort key) are kept alongside.
    """
    value = F.to_json(F.struct(*[F.col(f) for f in schemas.EVENT_FIELDS]), {"ignoreNullFields": "false"})
    return events.select(
        F.col(key_col).cast("binary").alias("key"), value.cast("binary").alias("value"), *(carry or [])
    )
