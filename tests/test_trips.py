"""Trip and lateness reports against plain Python. Rows that no table gives are made up."""

import datetime
import json
import math
import re
from collections import defaultdict

import pytest

from vialake import schemas
from vialake.operators.events import decode_positions, format_event_fields
from vialake.plans import trips


def _time(text):
    try:
        return datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text and len(text) == 19 else None
    except ValueError:
        return None


def _number(text):
    text = (text or "").strip(" \t\n\v\f\r")
    return float(text) if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) else None


def _km(a, b):
    (p, l), (q, m) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def _plain_status(requests, decoded):
    reports = defaultdict(set)
    for r in decoded:
        if r["key"] is not None and _time(r["data_timestamp"]):
            reports[r["key"]].add(tuple(r)[1:])
    out = {}
    for r in requests:
        mine = reports[r["trip_id"]]
        times = [_time(e[4]) for e in mine]
        percents = [int(e[5].rstrip("%")) for e in mine if e[5] and re.fullmatch(r"\d+%?", e[5])]
        path = sorted((_time(e[4]), _number(e[2]), _number(e[3])) for e in mine if _number(e[2]) is not None and _number(e[3]) is not None)
        path = [(a, b) for _, a, b in path if (a, b) != (0, 0)]
        km = sum(map(_km, path, path[1:]))
        out[r["trip_id"]] = (len(mine), min(times, default=None), max(times, default=None), max(percents, default=None), km)
    return out


def _check_status(requests, records):
    got = trips.trip_status(requests, records).collect()
    want = _plain_status(requests.collect(), decode_positions(records).collect())
    assert len(got) == len(want)
    for r in got:
        *same, km = want[r["trip_id"]]
        assert [r["reports"], r["first_report"], r["last_report"], r["progress"]] == same
        assert r["distance_km"] == pytest.approx(km, abs=1e-6)


def test_trip_status_of_stored_trips(spark, odd):
    _check_status(spark.read.parquet(f"{odd}/trip_requests.parquet"), spark.read.parquet(f"{odd}/position_records.parquet"))


def test_trip_status_over_many_hours(spark):
    start = datetime.datetime(2026, 3, 1)
    rows = []
    for i in range(5000):  # five days of one trip, out of order, with repeats and lost positions
        at = start + datetime.timedelta(seconds=(i * 7919 % 5000) * 86)
        event = {"vehicle_id": "v", "latitude": None if i % 50 == 0 else 40 + i % 7 / 10, "longitude": -3.0, "data_timestamp": str(at), "progress": i % 90}
        rows += [(b"long", json.dumps(event).encode(), "t", 0, i, start, 0)] * (1 + i % 2)
    records = spark.createDataFrame(rows, schemas.TOPIC_RECORD)
    requests = spark.createDataFrame([("long", "v", "x", start), ("long", "v", "x", start), ("none", "v", "x", start)], "trip_id string, vehicle_id string, dest_name string, start_ts timestamp_ntz")
    _check_status(requests, records)


def test_late_arrivals_across_a_clock_change(spark):
    def record(written, broker, vehicle="v"):
        return (b"k", json.dumps({"vehicle_id": vehicle, "data_timestamp": written}).encode(), "t", 0, 0, broker, 0)

    utc = datetime.timezone.utc
    rows = [
        # Before the change Madrid is an hour ahead of UTC, after it two.
        record("2026-03-29 01:30:00", datetime.datetime(2026, 3, 29, 1, 29, 59, tzinfo=utc)),
        record("2026-03-29 01:30:00", datetime.datetime(2026, 3, 29, 1, 30, 0, tzinfo=utc)),
        record("2026-03-29 03:30:00", datetime.datetime(2026, 3, 29, 2, 30, 0, 999999, tzinfo=utc), " v "),
        record("2026-03-30 03:30:00", datetime.datetime(2026, 3, 30, 1, 30, tzinfo=utc)),
        record("2026-03-30 03:30:00", datetime.datetime(2026, 3, 30, 9, 30, 1, 500000, tzinfo=utc), " "),
        record("2026-03-30 03:30:00", datetime.datetime(2026, 3, 30, 1, 30, tzinfo=utc), None),
        record("2026-02-30 03:30:00", datetime.datetime(2026, 3, 30, 9, 30, tzinfo=utc)),
    ]
    got = trips.late_arrivals(spark.createDataFrame(rows, schemas.TOPIC_RECORD), "Europe/Madrid").collect()
    days = {(r["vehicle_id"], r["event_date"].day): tuple(r)[2:] for r in got}
    assert days == {("v", 29): (3, 2, 3600), (None, 30): (2, 1, 28801)}


def test_event_times_keep_their_hour_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        df = spark.sql("select timestamp_ntz'2026-03-29 02:30:00' event_ts, 7 progress_pct")
        row = format_event_fields(df).first()
        assert (row["data_timestamp"], row["progress"]) == ("2026-03-29 02:30:00", "7%")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
