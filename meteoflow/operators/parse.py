"""Raw observation documents to typed city, condition and reading columns.

Each raw row holds one JSON document. It is parsed once into text leaves;
every typed column is then a cast of a leaf. A row is valid when, in order:

1. the text parses as a JSON object;
2. ``$.id`` is a JSON integer or the text of one;
3. ``$.updatedAt`` is ISO-8601 date-time text;
4. ``$.weather[0].id`` is present and integral;
5. every other leaf that is present casts to its column type.

An invalid row carries the first failed check as its ``reason``. Valid and
rejected rows together are exactly the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import casts
from meteoflow.functions.documents import is_json_object, is_one_value
from meteoflow.functions.times import epoch_in_range, from_epoch_seconds, iso_to_utc
from meteoflow.schemas import DOCUMENT_TEXT, READING_COLUMNS

ENVELOPE_COLUMNS = ["_airbyte_ab_id", "_airbyte_emitted_at", "_airbyte_data"]

# (output column, JSON path inside the parsed document, kind)
_DOUBLE, _INT, _BIGINT = "double", "int", "bigint"
VALUE_LEAVES = [
    ("reading_time", "dt", _BIGINT),
    ("temperature", "main.temp", _DOUBLE),
    ("feels_like", "main.feels_like", _DOUBLE),
    ("temp_min", "main.temp_min", _DOUBLE),
    ("temp_max", "main.temp_max", _DOUBLE),
    ("humidity", "main.humidity", _INT),
    ("pressure", "main.pressure", _INT),
    ("sea_level", "main.sea_level", _INT),
    ("ground_level", "main.grnd_level", _INT),
    ("wind_speed", "wind.speed", _DOUBLE),
    ("wind_deg", "wind.deg", _INT),
    ("wind_gust", "wind.gust", _DOUBLE),
    ("visibility", "visibility", _INT),
    ("cloud_coverage", "clouds.all", _INT),
    ("latitude", "coord.lat", _DOUBLE),
    ("longitude", "coord.lon", _DOUBLE),
    ("timezone_offset", "timezone", _INT),
]

READING_OUTPUT = ["_airbyte_ab_id"] + [name for name, _ in READING_COLUMNS]
CITY_OUTPUT = ["_airbyte_ab_id", "city_id", "city_name", "latitude", "longitude", "country", "timezone_offset"]
CONDITION_OUTPUT = ["_airbyte_ab_id", "condition_id", "main", "description", "icon"]


def _leaf(path: str) -> Column:
    return F.col("doc." + path)


def _cast(text: Column, kind: str) -> tuple[Column, Column]:
    if kind == _DOUBLE:
        return casts.to_double(text), casts.double_fails(text)
    return casts.to_integer(text, kind), casts.integer_fails(text, kind)


def parse_documents(raw: DataFrame) -> DataFrame:
    """Envelope columns plus ``reason`` (NULL when valid) and every typed column.

    The JSON is parsed by one ``from_json`` and the typed row is built from
    it, each behind a generator, so the optimizer can copy neither the parse
    nor the casts into later filters and projections (measured faster than
    a plain projection for the parse).
    """
    doc = F.from_json(F.col("_airbyte_data"), DOCUMENT_TEXT, {"columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"})
    parsed = spread_for_parsing(raw).select(*ENVELOPE_COLUMNS, F.inline(F.array(F.struct(doc.alias("doc")))))

    data = F.col("_airbyte_data")
    # A structural mismatch (an object where text was expected) also sets the
    # corrupt column; such a document is still a JSON object and stays valid
    # with the mismatched field missing. Re-checked only for flagged rows.
    not_object = F.col("doc").isNull() | ~is_one_value(data) | (
        _leaf("_corrupt_record").isNotNull() & ~is_json_object(data)
    )
    first_weather = F.get(_leaf("weather"), 0)
    condition_text = first_weather["id"]

    typed = {}
    failures = []
    for name, path, kind in VALUE_LEAVES:
        value, fails = _cast(_leaf(path), kind)
        if name == "reading_time":
            fails = fails | (value.isNotNull() & ~epoch_in_range(value))
        typed[name] = value
        failures.append((fails, f"{path} does not cast to {kind}"))

    reason = F.when(not_object, F.lit("_airbyte_data is not a JSON object"))
    reason = reason.when(~F.coalesce(casts.is_integer_text(_leaf("id")), F.lit(False)), F.lit("id is not an integer"))
    reason = reason.when(iso_to_utc(_leaf("updatedAt")).isNull(), F.lit("updatedAt is not an ISO-8601 date-time"))
    reason = reason.when(
        ~F.coalesce(casts.is_integral(condition_text, "int"), F.lit(False)),
        F.lit("weather[0].id is missing or not integral"),
    )
    for fails, message in failures:
        reason = reason.when(fails, F.lit(message))

    typed_row = F.struct(
        reason.alias("reason"),
        from_epoch_seconds(typed["reading_time"]).alias("reading_time"),
        iso_to_utc(_leaf("updatedAt")).alias("updated_at"),
        _leaf("id").try_cast("bigint").alias("city_id"),
        casts.integral_value(condition_text, "int").alias("condition_id"),
        *[typed[name].alias(name) for name, _, _ in VALUE_LEAVES if name != "reading_time"],
        _leaf("name").alias("city_name"),
        _leaf("sys.country").alias("country"),
        first_weather["main"].alias("main"),
        first_weather["description"].alias("description"),
        first_weather["icon"].alias("icon"),
    )
    # A second generator keeps filters on `reason` from being pushed below
    # the casts, which would evaluate every cast twice.
    return parsed.select(*ENVELOPE_COLUMNS, F.inline(F.array(typed_row)))


def spread_for_parsing(raw: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan gives fewer splits than cores.

    Parsing is CPU-bound. A large table already has many more splits than
    cores and is left as it is; a table of one big row group would otherwise
    be parsed by a single task.
    """
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < cores:
        return raw.repartition(cores)
    return raw


def valid_documents(parsed: DataFrame) -> DataFrame:
    """Parsed rows that passed every check."""
    return parsed.filter(F.col("reason").isNull())


def observation_rejects(parsed: DataFrame) -> DataFrame:
    """Rows that cannot be loaded, each with the first check it fails."""
    return parsed.filter(F.col("reason").isNotNull()).select("_airbyte_ab_id", "_airbyte_emitted_at", "reason")


def rejects_summary(parsed: DataFrame) -> DataFrame:
    """Rejected raw rows per reason and emit day, to watch source quality over time."""
    return (
        observation_rejects(parsed)
        .groupBy("reason", F.to_date("_airbyte_emitted_at").alias("emitted_day"))
        .agg(F.count(F.lit(1)).alias("rejected"))
    )


def extract_readings(parsed: DataFrame) -> DataFrame:
    """One typed reading per valid document: two times, two keys and thirteen measures."""
    return valid_documents(parsed).select(*READING_OUTPUT)


def extract_cities(parsed: DataFrame) -> DataFrame:
    """The six city attributes of each valid document."""
    return valid_documents(parsed).select(*CITY_OUTPUT)


def extract_conditions(parsed: DataFrame) -> DataFrame:
    """The first weather element of each valid document."""
    return valid_documents(parsed).select(*CONDITION_OUTPUT)


def distinct_cities(parsed: DataFrame) -> DataFrame:
    """Every distinct combination of the six city attributes."""
    return extract_cities(parsed).drop("_airbyte_ab_id").distinct()


def distinct_conditions(parsed: DataFrame) -> DataFrame:
    """Every distinct combination of condition labels."""
    return extract_conditions(parsed).drop("_airbyte_ab_id").distinct()


class RejectedDocuments(ValueError):
    """Raised in strict mode when any raw row fails validation."""
