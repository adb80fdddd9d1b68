"""Declared schemas of every dataset the jobs read or write.

Every stream and every read of the lake uses one of these; nothing is
inferred.  Inference would read a vehicle id such as ``007`` as a number.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: The six text fields of a position event, in landing order.
EVENT_FIELDS = ["vehicle_id", "model", "latitude", "longitude", "data_timestamp", "progress"]

#: Landing layer columns, in order.
LANDING_COLUMNS = ["key", *EVENT_FIELDS]

#: Staging layer columns, in order.
STAGING_COLUMNS = ["trip_id", *EVENT_FIELDS, "localidad_actual"]

#: Column the landing and staging layers are partitioned by.
PARTITION_COLUMN = "vehicle_id"

#: Records as a Kafka source delivers them.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

#: The JSON value of a position record, every field read as text.
EVENT = T.StructType([T.StructField(n, T.StringType()) for n in EVENT_FIELDS])


def _strings(names):
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


#: Landing rows in landing order.
LANDING = _strings(LANDING_COLUMNS)

#: Staging rows in staging order.
STAGING = _strings(STAGING_COLUMNS)


def with_partition_last(schema: T.StructType, column: str = PARTITION_COLUMN) -> T.StructType:
    """The same fields with the partition column moved to the end.

    A file stream started on an empty directory matches data columns to the
    declared schema by position and appends partition values last; declaring
    the partition column anywhere else shifts every value after it.
    """
    fields = [f for f in schema.fields if f.name != column]
    return T.StructType(fields + [f for f in schema.fields if f.name == column])


#: The 19 fields of a gazetteer line, in file order.
GAZETTEER_FIELDS = [
    "geonameid",
    "name",
    "asciiname",
    "alternatenames",
    "lat",
    "lon",
    "feature_class",
    "feature_code",
    "country_code",
    "cc2",
    "admin1_code",
    "admin2_code",
    "admin3_code",
    "admin4_code",
    "population",
    "elevation",
    "dem",
    "timezone",
    "modification_date",
]

GAZETTEER = _strings(GAZETTEER_FIELDS)

#: The published locality dimension.
LOCALITIES = T.StructType(
    [
        T.StructField("locality_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("comunidad", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

#: The common layer: one typed row for each distinct staging row, partitioned by the last column.
COMMON = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("progress", T.IntegerType()),
        T.StructField("localidad_actual", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
)

#: The latest position of each vehicle.
LIVE_STATUS = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("progress", T.StringType()),
        T.StructField("localidad_actual", T.StringType()),
    ]
)

#: Topic records after validation, partitioned by the last column.
VALIDATED = T.StructType(
    [
        *TOPIC_RECORD.fields,
        T.StructField("bad_fields", T.ArrayType(T.StringType())),
        T.StructField("outcome", T.StringType()),
    ]
)

#: The part of a routing response the replay uses.
ROUTE_DOCUMENT = T.StructType(
    [
        T.StructField(
            "routes",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [T.StructField("coordinates", T.ArrayType(T.ArrayType(T.DoubleType())))]
                            ),
                        )
                    ]
                )
            ),
        )
    ]
)
