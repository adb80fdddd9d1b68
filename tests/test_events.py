import json

from hypothesis import given, settings
from hypothesis import strategies as st

from vialake.operators.events import decode_positions, encode_positions

FIELDS = ["vehicle_id", "model", "latitude", "longitude", "data_timestamp", "progress"]


def _decode(spark, values, key="trip_1"):
    rows = [(key.encode() if key is not None else None, v.encode() if v is not None else None) for v in values]
    df = spark.createDataFrame(rows, "key binary, value binary")
    return [r.asDict() for r in decode_positions(df).collect()]


def test_well_formed_record(spark):
    # Made-up event for the test.
    v = json.dumps(
        {
            "vehicle_id": "vehicle_id_49",
            "model": "Opel Corsa",
            "latitude": 40.4168,
            "longitude": -3.7038,
            "data_timestamp": "2024-01-01 08:00:00",
            "progress": "0%",
        }
    )
    (row,) = _decode(spark, [v])
    assert row == {
        "key": "trip_1",
        "vehicle_id": "vehicle_id_49",
        "model": "Opel Corsa",
        "latitude": "40.4168",
        "longitude": "-3.7038",
        "data_timestamp": "2024-01-01 08:00:00",
        "progress": "0%",
    }


def test_number_text_and_extra_fields(spark):
    rows = _decode(spark, ['{"latitude": 1e-05}', '{"model": "x", "speed": 3}', '{"latitude": -3.70380, "progress": 45}'])
    assert rows[0]["latitude"] == "1.0E-5" and rows[0]["model"] is None
    assert rows[1]["model"] == "x"
    assert rows[2]["latitude"] == "-3.7038" and rows[2]["progress"] == "45"


def test_case_sensitive_names(spark):
    (row,) = _decode(spark, ['{"Model": "x", "Latitude": 3}'])
    assert all(row[f] is None for f in FIELDS)


def test_not_an_object_keeps_key(spark):
    bad = ["oops", '{"vehicle_id": "a"', '[{"vehicle_id": "a"}]', "", "null", None]
    rows = _decode(spark, bad)
    assert len(rows) == len(bad)
    for r in rows:
        assert r["key"] == "trip_1"
        assert all(r[f] is None for f in FIELDS)


def test_strings_kept_exactly(spark):
    (row,) = _decode(spark, ['{"vehicle_id": " v 1 ", "model": "", "latitude": " 40.1 ", "progress": "\\u00e9"}'])
    assert row["vehicle_id"] == " v 1 " and row["model"] == "" and row["latitude"] == " 40.1 "
    assert row["progress"] == "é"


def test_null_key(spark):
    (row,) = _decode(spark, ['{"model": "x"}'], key=None)
    assert row["key"] is None and row["model"] == "x"


text = st.one_of(st.none(), st.text(max_size=12))


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text(min_size=1, max_size=8),
            text,
            text,
            st.floats(-90, 90, allow_nan=False),
            st.floats(-180, 180, allow_nan=False),
            text,
            text,
        ),
        min_size=1,
        max_size=5,
    )
)
def test_decode_undoes_encode(spark, events):
    schema = "trip_id string, vehicle_id string, model string, latitude double, longitude double, data_timestamp string, progress string"
    df = spark.createDataFrame(events, schema)
    back = decode_positions(encode_positions(df)).collect()
    assert len(back) == len(events)
    by_key = {}
    for e in events:
        by_key.setdefault(e[0], []).append(e)
    for r in back:
        cands = by_key[r["key"]]
        assert any(
            r["vehicle_id"] == e[1]
            and r["model"] == e[2]
            and float(r["latitude"]) == e[3]
            and float(r["longitude"]) == e[4]
            and r["data_timestamp"] == e[5]
            and r["progress"] == e[6]
            for e in cands
        )


def test_encoded_value_has_all_six_fields(spark):
    df = spark.createDataFrame(
        [("trip_9", None, "m", 1.5, -2.25, None, "3%")],
        "trip_id string, vehicle_id string, model string, latitude double, longitude double, data_timestamp string, progress string",
    )
    rec = encode_positions(df).first()
    obj = json.loads(bytes(rec["value"]).decode())
    assert bytes(rec["key"]).decode() == "trip_9"
    assert set(obj) == set(FIELDS)
    assert obj["vehicle_id"] is None and obj["latitude"] == 1.5
