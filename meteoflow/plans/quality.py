"""Data-quality reports over the raw documents and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import quality as ops
from meteoflow.plans.common import parsed_raw
from meteoflow.sources.tables import read_table


def duplicate_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored keys held by more than one fact row."""
    return ops.duplicate_facts(read_table(spark, folder, "fact_weather_readings"))


def raw_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Reading keys carried by several raw rows, with record and document counts."""
    return ops.raw_repeats(parsed_raw(spark, folder))


def late_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings older than the newest stored reading of their city."""
    return ops.late_raw_readings(parsed_raw(spark, folder), read_table(spark, folder, "fact_weather_readings"))


def shared_city_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names held by several city ids."""
    return ops.shared_city_names(read_table(spark, folder, "dim_city")).orderBy("city_name")


def city_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Stored cities whose name the next load would replace."""
    return ops.city_renames(read_table(spark, folder, "dim_city"), parsed_raw(spark, folder))


def condition_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Condition ids sent with more than one label set."""
    return ops.condition_label_conflicts(parsed_raw(spark, folder)).orderBy("condition_id")


def poll_gaps(spark: SparkSession, folder: str, max_hours: float = 3.0) -> DataFrame:
    """Stretches longer than `max_hours` without a stored poll, per city."""
    return ops.poll_gaps(read_table(spark, folder, "fact_weather_readings"), max_hours).orderBy("city_id", "gap_start")


def city_freshness(spark: SparkSession, folder: str, max_age_hours: float = 3.0) -> DataFrame:
    """Age of each city's newest stored poll at the newest poll time, and whether it exceeds `max_age_hours`."""
    return ops.city_freshness(
        read_table(spark, folder, "fact_weather_readings"), read_table(spark, folder, "dim_city"), max_age_hours
    ).orderBy("city_id")
