"""Declared schemas of the landed tables and of the data products.

Schemas are always declared, never inferred, so that a file written by
another tool with drifting types fails loudly instead of changing a column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

WEATHERAPI = "weatherapi"
OPENWEATHERMAP = "openweathermap"
SOURCES = (WEATHERAPI, OPENWEATHERMAP)

# Required keys of each provider client's flat record, in the order used to
# report the first missing or mistyped key.
WEATHERAPI_KEYS = (
    "city", "country", "lat", "lon", "obs_time_utc", "temp_c", "humidity",
    "pressure_hpa", "wind_kph", "condition", "raw",
)
OPENWEATHERMAP_KEYS = (
    "city", "country", "lat", "lon", "dt", "temp_c", "humidity",
    "pressure_hpa", "wind_speed", "condition", "raw",
)
REQUIRED_KEYS = {WEATHERAPI: WEATHERAPI_KEYS, OPENWEATHERMAP: OPENWEATHERMAP_KEYS}
TIME_KEYS = {WEATHERAPI: "obs_time_utc", OPENWEATHERMAP: "dt"}
NUMBER_KEYS = ("lat", "lon", "temp_c", "humidity", "pressure_hpa", "wind_kph", "wind_speed")
TEXT_KEYS = ("city", "country", "condition", "raw")

KEY_COLUMNS = ("source", "city", "obs_time_utc")

# The observation, in field order.
OBSERVATION_COLUMNS = (
    "source", "city", "country", "lat", "lon", "obs_type", "obs_time_utc", "temp_c",
    "humidity", "pressure_hpa", "wind_speed_ms", "condition", "ingest_ts", "raw",
)
# Observation columns that are not part of the key.
VALUE_COLUMNS = tuple(c for c in OBSERVATION_COLUMNS if c not in KEY_COLUMNS)
STORE_COLUMNS = OBSERVATION_COLUMNS + ("qc_note",)
LAKE_PARTITIONS = ("source", "dt", "hour")
LAKE_COLUMNS = OBSERVATION_COLUMNS + ("dt", "hour")


def _fields(spec: str) -> list[StructField]:
    kinds = {
        "bigint": LongType(), "int": IntegerType(), "string": StringType(),
        "double": DoubleType(), "timestamp": TimestampType(), "boolean": BooleanType(),
        "timestamp_ntz": TimestampNTZType(), "binary": BinaryType(),
    }
    out = []
    for part in spec.split(","):
        name, kind = part.split()
        out.append(StructField(name, kinds[kind], True))
    return out


def struct(spec: str) -> StructType:
    """A StructType from ``"name type, name type"`` text."""
    return StructType(_fields(spec))


CITY_LISTS = struct(
    "list_id bigint, list_name string, cities string, zone string, interval_sec int,"
    " bucket string, updated_at timestamp"
)
CLIENT_RECORDS = struct(
    "seq bigint, batch_id bigint, source string, request_city string, fetched_at timestamp,"
    " record string, error string"
)
OWM_RESPONSES = struct(
    "seq bigint, request_city string, status int, body string, error string, fetched_at timestamp"
)
OBSERVATION = struct(
    "source string, city string, country string, lat double, lon double, obs_type string,"
    " obs_time_utc timestamp, temp_c double, humidity double, pressure_hpa double,"
    " wind_speed_ms double, condition string, ingest_ts timestamp, raw string"
)
OBSERVATION_STORE = StructType(OBSERVATION.fields + [StructField("qc_note", StringType(), True)])
LAKE_FILE = struct(
    "city string, country string, lat double, lon double, obs_type string,"
    " obs_time_utc timestamp_ntz, temp_c double, humidity double, pressure_hpa double,"
    " wind_speed_ms double, condition string, ingest_ts timestamp_ntz, raw string"
)
# The lake as read back: file columns plus the three path columns as text.
LAKE = StructType(
    [StructField("source", StringType(), True)] + LAKE_FILE.fields
    + [StructField("dt", StringType(), True), StructField("hour", StringType(), True)]
)
# Fields of the provider's whole response that the lake has only since they were backfilled.
RESPONSE_FIELDS = StructType(
    struct("gust double, cloud_pct double, uv double, vis_km double, station string").fields
    + [StructField("alerts", ArrayType(struct("level string, note string")), True)]
)
EXTENDED_LAKE = StructType(LAKE.fields + RESPONSE_FIELDS.fields)
LAKE_ROWS = StructType(LAKE.fields + [StructField("object_name", StringType(), True)])
EVENT_MESSAGES = struct(
    "topic string, partition int, offset bigint, timestamp timestamp, value binary"
)

TABLES = {
    "city_lists": CITY_LISTS,
    "client_records": CLIENT_RECORDS,
    "owm_responses": OWM_RESPONSES,
    "observation_store": OBSERVATION_STORE,
    "lake_rows": LAKE_ROWS,
    "event_messages": EVENT_MESSAGES,
}
