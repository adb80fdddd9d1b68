"""Reports on requested trips and on late records, straight from the position topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vialake.functions.fields import event_time, name_or_null, position, progress_percent
from vialake.functions.geo import haversine_km
from vialake.operators.events import decode_positions
from vialake.sources.tables import read_table


def path_length(positions: DataFrame, key: str, part: str = "hour") -> DataFrame:
    """Per ``key`` and ``part`` of its time: the kilometres of its path through these positions.

    ``positions`` has ``event_ts`` and ``at``, a struct of ``lat`` and ``lon`` that may be
    null.  Positions follow each other by time, latitude and longitude.  The distance
    from the last position before a part to its first counts for the part, so a key's
    parts add up to its whole path, although no task holds more than one part.
    """
    ordered = F.struct("event_ts", "at.lat", "at.lon")
    placed = positions.where("at is not null").select(key, F.date_trunc(part, "event_ts").alias("part"), ordered.alias("p"))
    inside = Window.partitionBy(key, "part").orderBy("p")
    before = F.lag("p").over(inside)
    steps = placed.select(key, "part", "p", haversine_km(before["lat"], before["lon"], "p.lat", "p.lon").alias("km"))
    parts = steps.groupBy(key, "part").agg(F.min("p").alias("first"), F.max("p").alias("last"), F.sum("km").alias("km"))
    earlier = F.lag("last").over(Window.partitionBy(key).orderBy("part"))
    to_first = haversine_km(earlier["lat"], earlier["lon"], "first.lat", "first.lon")
    return parts.select(key, "part", (F.coalesce("km", F.lit(0.0)) + F.coalesce(to_first, F.lit(0.0))).alias("km"))


def trip_status(trips: DataFrame, records: DataFrame) -> DataFrame:
    """How each requested trip ran: its reports, first and last time, progress and kilometres.

    Reports are the topic records with the trip's id as key and a real event time;
    repeated deliveries count once.  Trips that never reported have none.
    """
    decoded = decode_positions(records).where(F.col("key").isNotNull()).distinct()
    reports = decoded.select(
        F.col("key").alias("trip_id"),
        event_time("data_timestamp").alias("event_ts"),
        progress_percent("progress").alias("percent"),
        position("latitude", "longitude").alias("at"),
    ).where("event_ts is not null")
    ran = reports.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("event_ts").alias("first_report"),
        F.max("event_ts").alias("last_report"),
        F.max("percent").alias("progress"),
    )
    driven = path_length(reports, "trip_id").groupBy("trip_id").agg(F.sum("km").alias("km"))
    requested = trips.dropDuplicates(["trip_id"]).select("trip_id", "vehicle_id", "dest_name", "start_ts")
    return requested.join(ran, "trip_id", "left").join(driven, "trip_id", "left").select(
        "trip_id",
        "vehicle_id",
        "dest_name",
        "start_ts",
        F.coalesce("reports", F.lit(0)).cast("long").alias("reports"),
        "first_report",
        "last_report",
        "progress",
        F.coalesce("km", F.lit(0.0)).alias("distance_km"),
    )


def late_arrivals(records: DataFrame, zone: str = "UTC", limit_seconds: int = 3600) -> DataFrame:
    """Per vehicle and event date: records, those ``limit_seconds`` late or more, and the longest delay.

    The delay runs from the event time, local time of ``zone`` with the offset then in
    force, to the broker's.  Only days with late records are listed; records
    without a real event time don't count, and those without a vehicle form one group.
    """
    event = event_time("data_timestamp")
    # With its zone the text names an instant, whatever the session's zone is.
    instant = F.when(event.isNotNull(), F.concat("data_timestamp", F.lit(f" {zone}")).try_cast("timestamp"))
    delays = decode_positions(records, carry=["timestamp"]).select(
        name_or_null("vehicle_id").alias("vehicle_id"),
        F.to_date(event).alias("event_date"),
        (F.unix_micros("timestamp") - F.unix_micros(instant)).alias("delay"),
    )
    late = F.col("delay") >= limit_seconds * 1_000_000
    days = delays.where("event_date is not null").groupBy("vehicle_id", "event_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("late_records"),
        F.expr("max(delay) div 1000000").alias("max_delay_seconds"),
    )
    return days.where("late_records > 0")


def trip_status_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return trip_status(read_table(spark, folder, "trip_requests"), read_table(spark, folder, "position_records"))


def late_arrivals_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrivals(read_table(spark, folder, "position_records"))
