import datetime as dt
import json


def test_format_event_fields(spark):
    from vialake.operators.events import format_event_fields

    df = spark.createDataFrame([(dt.datetime(2026, 3, 2, 8, 0, 5), 45)], "event_ts timestamp_ntz, progress_pct int")
    row = format_event_fields(df).first()
    assert (row.data_timestamp, row.progress) == ("2026-03-02 08:00:05", "45%")
