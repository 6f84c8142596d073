"""Schemas of the tables the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ENVELOPE = _struct(
    ("_airbyte_ab_id", StringType()),
    ("_airbyte_emitted_at", TimestampNTZType()),
    ("_airbyte_data", StringType()),
)

DIM_CITY = _struct(
    ("city_id", LongType()),
    ("city_name", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("country", StringType()),
    ("timezone_offset", IntegerType()),
)

DIM_CONDITION = _struct(
    ("condition_id", IntegerType()),
    ("main", StringType()),
    ("description", StringType()),
    ("icon", StringType()),
)

READING_COLUMNS = [
    ("reading_time", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
    ("city_id", LongType()),
    ("condition_id", IntegerType()),
    ("temperature", DoubleType()),
    ("feels_like", DoubleType()),
    ("temp_min", DoubleType()),
    ("temp_max", DoubleType()),
    ("humidity", IntegerType()),
    ("pressure", IntegerType()),
    ("sea_level", IntegerType()),
    ("ground_level", IntegerType()),
    ("wind_speed", DoubleType()),
    ("wind_deg", IntegerType()),
    ("wind_gust", DoubleType()),
    ("visibility", IntegerType()),
    ("cloud_coverage", IntegerType()),
]

FACT = _struct(("reading_id", StringType()), *READING_COLUMNS)
FACT_COLUMNS = [f.name for f in FACT.fields]

STAGING = _struct(
    ("city_id", LongType()),
    ("updated_at", TimestampNTZType()),
    ("payload", StringType()),
)

LOCATIONS = _struct(("location", StringType()))

GAZETTEER = _struct(
    ("location", StringType()),
    ("candidate_rank", IntegerType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
)

FETCHED = _struct(
    ("location", StringType()),
    ("status", IntegerType()),
    ("payload", StringType()),
    ("updated_at", TimestampNTZType()),
    ("error", StringType()),
)

RESPONSES = _struct(
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("polled_at", TimestampNTZType()),
    ("status", IntegerType()),
    ("payload", StringType()),
    ("error", StringType()),
)

POLL_OUTCOMES = _struct(
    ("location", StringType()),
    ("status", IntegerType()),
    ("updated_at", TimestampNTZType()),
    ("outcome", StringType()),
    ("error", StringType()),
)

FEEDER_OUTCOMES = _struct(
    ("location", StringType()),
    ("lat", DoubleType()),
    ("lon", DoubleType()),
    ("polled_at", TimestampNTZType()),
    ("status", IntegerType()),
    ("stage", StringType()),
    ("outcome", StringType()),
    ("city_id", LongType()),
)

NEWEST_POLLS = _struct(("city_id", LongType()), ("updated_at", TimestampNTZType()))

REJECTS = _struct(
    ("_airbyte_ab_id", StringType()),
    ("_airbyte_emitted_at", TimestampNTZType()),
    ("reason", StringType()),
)

AUDIT = _struct(("table_name", StringType()), ("row_count", LongType()))

CHECK = _struct(
    ("table_name", StringType()),
    ("present", BooleanType()),
    ("row_count", LongType()),
)

# Observation document as read by the loaders. Every leaf is read as text and
# cast afterwards, so numeric text ("85"), decimals for integer fields (85.0,
# 85.6) and unparsable values can be told apart instead of all becoming NULL.
_S = StringType()
DOCUMENT_TEXT = StructType(
    [
        StructField("id", _S),
        StructField("name", _S),
        StructField("timezone", _S),
        StructField("dt", _S),
        StructField("updatedAt", _S),
        StructField("visibility", _S),
        StructField("coord", _struct(("lat", _S), ("lon", _S))),
        StructField("sys", _struct(("country", _S))),
        StructField(
            "weather",
            ArrayType(_struct(("id", _S), ("main", _S), ("description", _S), ("icon", _S))),
        ),
        StructField(
            "main",
            _struct(
                ("temp", _S),
                ("feels_like", _S),
                ("temp_min", _S),
                ("temp_max", _S),
                ("humidity", _S),
                ("pressure", _S),
                ("sea_level", _S),
                ("grnd_level", _S),
            ),
        ),
        StructField("wind", _struct(("speed", _S), ("deg", _S), ("gust", _S))),
        StructField("clouds", _struct(("all", _S))),
        StructField("_corrupt_record", _S),
    ]
)

TABLES = {
    "raw_weather": ENVELOPE,
    "dim_city": DIM_CITY,
    "dim_weather_condition": DIM_CONDITION,
    "fact_weather_readings": FACT,
    "staging": STAGING,
    "locations": LOCATIONS,
    "gazetteer": GAZETTEER,
    "fetched": FETCHED,
    "service_responses": RESPONSES,
}
