import math

import pytest
from pyspark.sql import functions as F

from vialake.functions.geo import haversine_km, locality_label
from vialake.functions.numbers import parse_plain_number


@pytest.mark.parametrize(
    "a, b, km",
    [
        ((40.4168, -3.7038), (41.3874, 2.1686), 505.095664),
        ((0.0, 0.0), (0.0, 1.0), 111.194927),
        ((0.0, 179.5), (0.0, -179.5), 111.194927),
        ((2.5, 0.0), (-2.5, 180.0), 20015.086796),
    ],
)
def test_haversine_fixtures(spark, a, b, km):
    df = spark.createDataFrame([(*a, *b)], "lat1 double, lon1 double, lat2 double, lon2 double")
    got = df.select(haversine_km("lat1", "lon1", "lat2", "lon2")).first()[0]
    back = df.select(haversine_km("lat2", "lon2", "lat1", "lon1")).first()[0]
    assert round(got, 6) == km
    assert got == pytest.approx(back, abs=1e-9)


def test_haversine_null_and_non_finite(spark):
    rows = [(None, 0.0, 0.0, 0.0), (float("nan"), 0.0, 0.0, 0.0), (float("inf"), 0.0, 0.0, 0.0), (1.0, 2.0, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "lat1 double, lon1 double, lat2 double, lon2 double")
    got = [r[0] for r in df.select(haversine_km("lat1", "lon1", "lat2", "lon2")).collect()]
    assert got[:3] == [None, None, None]
    assert got[3] == 0.0


@pytest.mark.parametrize(
    "text, value",
    [
        ("40.4168", 40.4168),
        ("  41.4  ", 41.4),
        ("-3", -3.0),
        ("+2.5", 2.5),
        ("1.0E-5", 1e-05),
        ("1e5", 1e5),
        ("5.", 5.0),
        (".5", 0.5),
        (None, None),
        ("", None),
        ("n/a", None),
        ("40,4", None),
        ("1d", None),
        ("0x1p3", None),
        ("NaN", None),
        ("inf", None),
        ("Infinity", None),
        ("1e400", None),
        ("x", None),
        ("1_0", None),
    ],
)
def test_parse_plain_number(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_plain_number("t")).first()[0] == value


def test_label_skips_null_parts(spark):
    rows = [("Madrid", "Madrid"), (None, "Madrid"), ("Madrid", None), (None, None), (" a ", "Ñ")]
    df = spark.createDataFrame(rows, "name string, province string")
    got = [r[0] for r in df.select(locality_label("name", "province")).collect()]
    assert got == ["Madrid, Madrid", "Madrid", "Madrid", "", " a , Ñ"]


def test_distance_symmetric_random(spark):
    import random

    rnd = random.Random(7)
    rows = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180), rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(200)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = df.select(haversine_km("a", "b", "c", "d").alias("x"), haversine_km("c", "d", "a", "b").alias("y")).collect()
    for r in out:
        assert math.isclose(r.x, r.y, rel_tol=1e-12, abs_tol=1e-9)
        assert 0 <= r.x <= math.pi * 6371 + 1e-6


def test_trip_crow_distance_columns(spark, sf0001):
    from vialake.plans.enrich import trip_crow_distance_from_tables

    df = trip_crow_distance_from_tables(spark, sf0001)
    assert df.columns == ["trip_id", "distance_km"]
    trips = spark.read.parquet(f"{sf0001}/trip_requests.parquet")
    assert df.count() == trips.select("trip_id").distinct().count()
    assert df.where(F.col("distance_km") < 0).count() == 0
