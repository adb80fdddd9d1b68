"""Staging to the common layer: typed, de-duplicated positions for reporting.

Staging keeps every delivered record as text, producer retries included.
The common layer is what reports read: one row per distinct staging row,
coordinates and progress as numbers, the event time as a timestamp, and
the event date as the partition column so reports on a day prune files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vialake import schemas
from vialake.functions.numbers import parse_plain_number
from vialake.plans.enrich import landed_positions_index, to_staging
from vialake.session import run_folder
from vialake.sources.tables import read_table

COMMON_COLUMNS = [
    "trip_id",
    "vehicle_id",
    "model",
    "latitude",
    "longitude",
    "event_ts",
    "progress_pct",
    "localidad_actual",
    "event_date",
]


def staging_to_common(staging: DataFrame) -> DataFrame:
    """Distinct staging rows with typed columns; unparsable values become null."""
    distinct = staging.select(*schemas.STAGING_COLUMNS).dropDuplicates()
    # Event time has no zone: parsed without the session's.
    written = F.col("data_timestamp").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$")
    ts = F.when(written, F.col("data_timestamp").try_cast(T.TimestampNTZType()))
    pct = F.regexp_extract("progress", r"^\s*(\d+)\s*%?\s*$", 1)
    return distinct.select(
        "trip_id",
        F.when(F.col("vehicle_id") != "", F.col("vehicle_id")).alias("vehicle_id"),
        "model",
        parse_plain_number("latitude").alias("latitude"),
        parse_plain_number("longitude").alias("longitude"),
        ts.alias("event_ts"),
        F.when(pct != "", pct.try_cast("int")).alias("progress_pct"),
        "localidad_actual",
        F.to_date(ts).alias("event_date"),
    )


def write_common(common: DataFrame, path: str) -> None:
    """Append to the common layer, partitioned by event date."""
    common.write.mode("append").partitionBy("event_date").parquet(path)


def staging_to_common_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Landed positions through staging into the common layer, read back."""
    staging = to_staging(read_table(spark, folder, "landed_positions"), landed_positions_index(spark, folder))
    path = f"{run_folder(spark, 'staging_to_common')}/common"
    write_common(staging_to_common(staging), path)
    return spark.read.parquet(path).select(*COMMON_COLUMNS)


def vehicle_daily_activity(common: DataFrame) -> DataFrame:
    """Per vehicle and event date: reports, distinct trips and localities, first and last report.

    A two-phase aggregation: partial counts per task before the shuffle, so a
    vehicle sending a large share of all reports costs one row per task.
    """
    return common.groupBy("vehicle_id", "event_date").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_distinct("trip_id").alias("trips"),
        F.count_distinct("localidad_actual").alias("localities"),
        F.min("event_ts").alias("first_report"),
        F.max("event_ts").alias("last_report"),
    )


def locality_visits(common: DataFrame, bucket: str = "hour") -> DataFrame:
    """Runs of consecutive reports of a trip tagged with the same locality, in event order.

    One row per run: ``trip_id``, ``visit`` (1-based), ``localidad_actual``,
    first and last report time and the number of reports.  Reports are
    ordered by time, then progress and coordinates, so equal times order
    the same way every run.

    No trip is ever held by one task: reports are ordered within windows of
    (trip, time ``bucket``); the last locality of each bucket and the number
    of runs started in it form a small per-bucket summary, whose running
    sums link each bucket to the one before.  The final count per run is a
    partial aggregation.
    """
    keyed = common.where(F.col("trip_id").isNotNull()).withColumn(
        "_bucket", F.coalesce(F.date_trunc(bucket, "event_ts"), F.lit("9999-12-31").cast("timestamp"))
    )
    order_cols = [
        F.col("event_ts").asc_nulls_last(),
        F.col("progress_pct").asc_nulls_last(),
        F.col("latitude").asc_nulls_first(),
        F.col("longitude").asc_nulls_first(),
    ]
    in_bucket = Window.partitionBy("trip_id", "_bucket").orderBy(*order_cols)
    rows = keyed.withColumn("_prev", F.lag("localidad_actual").over(in_bucket)).withColumn(
        "_rn", F.row_number().over(in_bucket)
    )
    # The in-bucket order as a comparable value: null times and progress last.
    rank_key = F.struct(
        F.col("event_ts").isNull(),
        F.col("event_ts"),
        F.col("progress_pct").isNull(),
        F.col("progress_pct"),
        F.col("latitude"),
        F.col("longitude"),
        F.col("_rn"),
    )
    by_bucket = Window.partitionBy("trip_id").orderBy("_bucket")
    summary = (
        rows.groupBy("trip_id", "_bucket")
        .agg(
            F.max_by("localidad_actual", rank_key).alias("_last"),
            F.min_by("localidad_actual", rank_key).alias("_first"),
            F.sum(F.when(F.col("_rn") > 1, F.when(F.col("_prev") != F.col("localidad_actual"), 1).otherwise(0))).alias("_inner"),
        )
        .withColumn("_before", F.lag("_last").over(by_bucket))
        .withColumn("_opens", F.when(F.col("_before").isNull() | (F.col("_before") != F.col("_first")), 1).otherwise(0))
        .withColumn("_runs", F.col("_opens") + F.coalesce(F.col("_inner"), F.lit(0)))
        .withColumn("_offset", F.coalesce(F.sum("_runs").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select("trip_id", "_bucket", "_before", "_offset")
    )
    joined = rows.join(summary, ["trip_id", "_bucket"])
    prev = F.when(F.col("_rn") == 1, F.col("_before")).otherwise(F.col("_prev"))
    started = F.when(prev.isNull() | (prev != F.col("localidad_actual")), 1).otherwise(0)
    numbered = joined.withColumn("_new", started).withColumn(
        "visit", F.col("_offset") + F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("trip_id", "visit").agg(
        F.first("localidad_actual").alias("localidad_actual"),
        F.min("event_ts").alias("arrived"),
        F.max("event_ts").alias("left"),
        F.count(F.lit(1)).alias("positions"),
    )


def _common_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    staging = to_staging(read_table(spark, folder, "landed_positions"), landed_positions_index(spark, folder))
    return staging_to_common(staging)


def vehicle_daily_activity_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return vehicle_daily_activity(_common_from_tables(spark, folder))


def locality_visits_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return locality_visits(_common_from_tables(spark, folder))
