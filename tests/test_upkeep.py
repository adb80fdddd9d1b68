"""Keeping tables current: the common layer, live status, validation, compaction and versions. All rows are made up."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from vialake import schemas
from vialake.sources.localities import read_localities, write_localities

PLACES = [(1, "Madrid", "Madrid", "Madrid", 40.4168, -3.7038), (2, "Barcelona", "Barcelona", "Cataluña", 41.3874, 2.1686)]


def _staging(spark, rows):
    return spark.createDataFrame(rows, schemas.STAGING)


STAGED = [
    ("t1", "v1", "m", "40.1", "-3.5", "2026-03-02 10:00:00", "5%", "A"),
    ("t1", "v1", "m", "40.1", "-3.5", "2026-03-02 10:00:00", "5%", "A"),
    ("t1", "v1", "m", " 40.10 ", "-3.5", "2026-03-02 10:00:00", "5", "A"),
    (None, None, None, None, None, None, None, "Desconocido"),
    ("t2", "007", "m", "1d", "NaN", "2026-02-30 10:00:00", "5 %", "A"),
    ("t3", "v2", "m", "1e-05", "2", "2026-03-03 00:00:00", "100%", "B"),
]
TYPED = {
    ("t1", "v1", "m", 40.1, -3.5, datetime.datetime(2026, 3, 2, 10), 5, "A"),
    (None, None, None, None, None, None, None, "Desconocido"),
    ("t2", "007", "m", None, None, None, None, "A"),
    ("t3", "v2", "m", 1e-05, 2.0, datetime.datetime(2026, 3, 3), 100, "B"),
}


def _record(offset, key="t", second=0, partition=0, **changed):
    event = {"vehicle_id": "v1", "model": "m", "latitude": 40.4, "longitude": -3.7, "data_timestamp": "2026-03-02 10:00:00", "progress": "5%"}
    value = json.dumps({**event, **changed}).encode()
    at = datetime.datetime(2026, 3, 2, 10, 0, second)
    return (None if key is None else key.encode(), value, "vehicle_positions", partition, offset, at, 0)


def _deliver(spark, folder, records):
    spark.createDataFrame(records, schemas.TOPIC_RECORD).write.mode("append").parquet(folder)


def _landed(spark, n, start=0):
    rows = [("t", ["007", None, "v "][i % 3], "m", str(i // 2), "2", "2026-03-02 10:00:00", "1%") for i in range(start, start + n)]
    return spark.createDataFrame([*rows, (None,) * 7], schemas.LANDING)


def test_stopped_publication_leaves_the_old_snapshot(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "localities")
    places = spark.createDataFrame(PLACES, schemas.LOCALITIES)
    write_localities(places, path)
    reading = read_localities(spark, path)
    failing = places.withColumn("name", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        write_localities(failing, path)
    places.limit(1).write.parquet(f"{path}/versions/unnamed")  # complete, but stopped before it was named
    assert read_localities(spark, path).count() == 2
    write_localities(places.limit(1), path)
    assert read_localities(spark, path).count() == 1
    assert reading.count() == 2  # who has begun keeps the old one
