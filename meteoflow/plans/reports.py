"""Batch report over the warehouse: overview, per-city summaries, extremes.

The report joins the stored readings to both dimensions once and derives
every section from that join. Per-city sections come out ordered by city
name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators import latest as latest_ops
from meteoflow.operators import reports as ops
from meteoflow.operators.star import cities_without_readings as _cities_without_readings
from meteoflow.operators.star import enriched_readings as join_star
from meteoflow.operators.star import facts_without_dimensions as _facts_without_dimensions
from meteoflow.operators.star import readings_of_known_conditions
from meteoflow.functions.rules import HISTORY_RULES
from meteoflow.plans.common import enriched, log, warehouse
from meteoflow.plans.loading import warehouse_check
from meteoflow.sources.tables import materialize


def _readings_and_cities(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    fact, cities, conditions = warehouse(spark, folder)
    return readings_of_known_conditions(fact, conditions), cities


def enriched_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored reading joined to its city and weather condition."""
    return enriched(spark, folder)


def city_overview(spark: SparkSession, folder: str) -> DataFrame:
    """The monitored cities with country and coordinates, by name."""
    _, cities, _ = warehouse(spark, folder)
    return ops.city_overview(cities).orderBy("city_name")


def temperature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature count, mean, min, max and deviation per city name."""
    return ops.temperature_summary(enriched(spark, folder)).orderBy("city_name")


def temperature_summary_by_city_id(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature statistics per city id, keeping same-named cities apart."""
    return ops.temperature_summary_by_city_id(*_readings_and_cities(spark, folder)).orderBy("city_id")


def daily_city_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and temperature range and mean per city and UTC day."""
    return ops.daily_city_summary(*_readings_and_cities(spark, folder)).orderBy("city_id", "day")


def hourly_temperature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The daily temperature profile of each city: statistics per UTC hour of day."""
    return ops.hourly_temperature_profile(*_readings_and_cities(spark, folder)).orderBy("city_id", "hour_utc")


def condition_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """How often each weather description occurred per city name."""
    return ops.condition_breakdown_ordered(enriched(spark, folder))


def wind_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and maximum wind and mean gust per city name."""
    return ops.wind_summary(enriched(spark, folder)).orderBy("city_name")


def atmosphere_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean humidity, pressure and visibility per city name."""
    return ops.atmosphere_summary(enriched(spark, folder)).orderBy("city_name")


def latest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Newest known temperature, humidity, wind and description per city name."""
    return latest_ops.latest_readings(enriched(spark, folder)).orderBy("city_name")


def extreme_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings over the heat, wind and visibility thresholds."""
    return ops.extreme_counts(enriched(spark, folder))


def city_extreme_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold crossings per city name."""
    return ops.city_extreme_counts(enriched(spark, folder)).orderBy("city_name")


def coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Joined readings and dimension cities."""
    fact, cities, conditions = warehouse(spark, folder)
    return ops.coverage(join_star(fact, cities, conditions), cities)


def high_temperature_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored reading hotter than 35 °C."""
    return ops.high_temperature_events(enriched(spark, folder))


def high_wind_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored reading with wind faster than 10 m/s."""
    return ops.high_wind_events(enriched(spark, folder))


def low_visibility_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored reading with visibility under 3000 m."""
    return ops.low_visibility_events(enriched(spark, folder))


def extreme_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every threshold crossing of the history, one row per reading and rule."""
    return ops.extreme_events(enriched(spark, folder))


def alert_periods(spark: SparkSession, folder: str, bucket_hours: float = 24.0) -> DataFrame:
    """Runs of consecutive readings per city in which a heat, wind or visibility rule fires."""
    periods = ops.alert_periods(*_readings_and_cities(spark, folder), bucket_hours)
    return periods.orderBy("city_id", "alert_type", "start_time")


def cities_without_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension cities with no stored reading."""
    fact, cities, _ = warehouse(spark, folder)
    return _cities_without_readings(cities, fact)


def facts_without_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings the star join drops, with the missing dimension."""
    return _facts_without_dimensions(*warehouse(spark, folder))


REPORT_SECTIONS = (
    "city_overview",
    "temperature_summary",
    "condition_breakdown",
    "wind_summary",
    "atmosphere_summary",
    "latest_readings",
    "extreme_counts",
    "high_temperature_events",
    "high_wind_events",
    "low_visibility_events",
)


def analysis_sections(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every section of the batch report as a DataFrame.

    The stored readings are joined once per pass and read in three passes:
    one grouped aggregate gives every per-name statistic and latest value,
    one pass gives all threshold events (and from them the extreme counts),
    and one gives the condition breakdown. The first two are small and are
    materialized in the checkpoint folder, so every section built on them
    reads them instead of the history. Fails naming missing tables; with no
    stored readings it warns and the per-city sections are empty.
    """
    checks = {row["table_name"]: row["row_count"] for row in warehouse_check(spark, folder).collect()}
    if not checks.get("fact_weather_readings"):
        log.warning("no weather readings found in %s; reports are empty", folder)
    fact, cities, conditions = warehouse(spark, folder)
    joined = join_star(fact, cities, conditions)
    per_city = materialize(ops.per_city_statistics(joined, latest_ops.LATEST_REPORT_COLUMNS))
    events = materialize(ops.extreme_events(joined))
    counts = events.agg(*[F.count_if(F.col("alert_type") == r.alert_type).alias(r.alert_type) for r in HISTORY_RULES])

    def event_list(rule, dtype):
        return events.filter(F.col("alert_type") == rule.alert_type).select(
            "city_name", F.col("value").cast(dtype).alias(rule.measure), "reading_time"
        )

    readings = joined.agg(F.count(F.lit(1)).alias("readings"))
    city_count = cities.agg(F.count(F.lit(1)).alias("cities"))
    return {
        "coverage": readings.unionByName(city_count, allowMissingColumns=True).agg(
            F.max("readings").alias("readings"), F.max("cities").alias("cities")
        ),
        "city_overview": ops.city_overview(cities).orderBy("city_name"),
        "temperature_summary": per_city.select(
            "city_name", "readings", "avg_temp", "min_temp", "max_temp", "std_dev"
        ).orderBy("city_name"),
        "condition_breakdown": ops.condition_breakdown_ordered(joined),
        "wind_summary": per_city.select("city_name", "avg_wind", "max_wind", "avg_gust").orderBy("city_name"),
        "atmosphere_summary": per_city.select(
            "city_name", "avg_humidity", "avg_pressure", "avg_visibility"
        ).orderBy("city_name"),
        "latest_readings": per_city.select(
            "city_name", *[F.col(f"latest_{c}").alias(c) for c in latest_ops.LATEST_REPORT_COLUMNS]
        ).orderBy("city_name"),
        "extreme_counts": counts,
        "high_temperature_events": event_list(HISTORY_RULES[0], "double"),
        "high_wind_events": event_list(HISTORY_RULES[1], "double"),
        "low_visibility_events": event_list(HISTORY_RULES[2], "int"),
    }


def as_report_rows(sections: dict[str, DataFrame]) -> DataFrame:
    """All sections stacked as (section, row as JSON) for export in one job; NULL fields are kept."""
    stacked = None
    for name, df in sections.items():
        part = df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked


def analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """The batch report entry point: every section as (section, row) lines."""
    return as_report_rows(analysis_sections(spark, folder))
