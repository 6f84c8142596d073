"""The star join of readings to their city and condition.

The condition dimension is a small fixed code list and is broadcast after
its size is checked. The city dimension grows with the number of places
monitored, so its join strategy is left to Spark's size estimate and
adaptive execution; a hot city on the fact side is split by AQE's skew join
when a shuffle join is chosen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.schemas import FACT_COLUMNS
from meteoflow.sources.tables import total_bytes

# Bounds under which a dimension is broadcast to every task.
BROADCAST_ROWS = 100_000
BROADCAST_FILE_BYTES = 16 * 1024 * 1024


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_FILE_BYTES) -> DataFrame:
    """Hint a broadcast only for a table shown to be small.

    A table read from files is sized from file-system metadata, with no Spark
    job. Otherwise at most ``max_rows + 1`` rows are counted, so the check
    stays cheap even when the table turns out to be large. A large table is
    returned as it is and joined by shuffle.
    """
    files = df.inputFiles()
    if files:
        small = total_bytes(df.sparkSession, files) <= max_bytes
    else:
        small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def _dimensions(cities: DataFrame, conditions: DataFrame):
    city = cities.select(
        F.col("city_id").alias("_city_id"), "city_name", "country", "latitude", "longitude"
    )
    condition = bounded_broadcast(
        conditions.select(
            F.col("condition_id").alias("_condition_id"),
            F.col("main").alias("_condition_main"),
            F.col("description").alias("_condition_desc"),
            F.col("icon").alias("_condition_icon"),
        )
    )
    return city, condition


def joined_readings(fact: DataFrame, cities: DataFrame, conditions: DataFrame) -> DataFrame:
    """Facts with both dimension rows; NULL keys and unmatched facts drop out."""
    city, condition = _dimensions(cities, conditions)
    return (
        fact.join(city, fact["city_id"] == city["_city_id"], "inner")
        .join(condition, fact["condition_id"] == condition["_condition_id"], "inner")
        .drop("_city_id", "_condition_id")
    )


def readings_of_known_conditions(fact: DataFrame, conditions: DataFrame) -> DataFrame:
    """Facts whose condition is known, as often as the star join returns them, without any city column."""
    known = bounded_broadcast(conditions.select(F.col("condition_id").alias("_condition_id")))
    return fact.join(known, fact["condition_id"] == known["_condition_id"], "inner").drop("_condition_id")


def city_names(cities: DataFrame) -> DataFrame:
    """(city_id, city_name, _copies): one row per city id, with the number of its dimension rows."""
    return cities.groupBy("city_id").agg(F.max("city_name").alias("city_name"), F.count(F.lit(1)).alias("_copies"))


def enriched_readings(fact: DataFrame, cities: DataFrame, conditions: DataFrame) -> DataFrame:
    """All 18 fact columns plus city name, country and the condition labels."""
    return joined_readings(fact, cities, conditions).select(
        *FACT_COLUMNS,
        "city_name",
        "country",
        F.col("_condition_main").alias("weather_main"),
        F.col("_condition_desc").alias("weather_desc"),
    )


FEED_COLUMNS = [
    "reading_time", "updated_at", "city_name", "country", "latitude", "longitude",
    "condition_main", "condition_desc", "icon", "temperature", "feels_like", "humidity",
    "pressure", "wind_speed", "wind_deg", "wind_gust", "visibility", "cloud_coverage",
]


def operations_feed(fact: DataFrame, cities: DataFrame, conditions: DataFrame, keep_city_id: bool = False) -> DataFrame:
    """The operations feed, newest reading first (NULL times last).

    ``keep_city_id`` carries the fact's city id as a tie-break for
    latest-value computations; it is not a feed column.
    """
    joined = joined_readings(fact, cities, conditions).select(
        *FEED_COLUMNS[:6],
        F.col("_condition_main").alias("condition_main"),
        F.col("_condition_desc").alias("condition_desc"),
        F.col("_condition_icon").alias("icon"),
        *FEED_COLUMNS[9:],
        *(["city_id"] if keep_city_id else []),
    )
    return joined


def newest_first(feed: DataFrame) -> DataFrame:
    """The feed ordered by observation time, newest first, NULL times last.

    Many cities share one observation time, so poll time and city follow as
    sort columns; a popular time can then be split over several tasks.
    """
    return feed.orderBy(F.col("reading_time").desc_nulls_last(), F.col("updated_at").desc_nulls_last(), "city_name")


def facts_without_dimensions(fact: DataFrame, cities: DataFrame, conditions: DataFrame) -> DataFrame:
    """Facts the star join drops, with which dimension is missing."""
    city_keys = cities.select(F.col("city_id").alias("_city_id"), F.lit(True).alias("_has_city")).distinct()
    condition_keys = bounded_broadcast(
        conditions.select(F.col("condition_id").alias("_condition_id"), F.lit(True).alias("_has_condition")).distinct()
    )
    flagged = (
        fact.select("reading_id", "city_id", "condition_id")
        .join(city_keys, F.col("city_id") == F.col("_city_id"), "left")
        .join(condition_keys, F.col("condition_id") == F.col("_condition_id"), "left")
    )
    has_city = F.coalesce(F.col("_has_city"), F.lit(False))
    has_condition = F.coalesce(F.col("_has_condition"), F.lit(False))
    missing = (
        F.when(~has_city & ~has_condition, "both").when(~has_city, "city").when(~has_condition, "condition")
    )
    return flagged.select("reading_id", "city_id", "condition_id", missing.alias("missing")).filter(
        F.col("missing").isNotNull()
    )


def cities_without_readings(cities: DataFrame, fact: DataFrame) -> DataFrame:
    """Dimension rows whose city id appears in no fact row.

    The fact side is reduced to distinct ids first (combined map-side), so a
    city holding a large share of the readings is one row per task.
    """
    fact_cities = fact.select("city_id").filter(F.col("city_id").isNotNull()).distinct()
    return cities.join(fact_cities, "city_id", "left_anti").select("city_id", "city_name", "country")
