"""Reading the input tables of a job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import parse
from meteoflow.operators.star import enriched_readings, operations_feed
from meteoflow.sources.tables import read_table, table_path

log = logging.getLogger("meteoflow")

WAREHOUSE_TABLES = ("dim_city", "dim_weather_condition", "fact_weather_readings")


class MissingTables(FileNotFoundError):
    """Raised when required warehouse tables are absent."""


def require_tables(spark: SparkSession, folder: str, names=WAREHOUSE_TABLES) -> None:
    """Raise naming every warehouse table missing from `folder`."""
    missing = [name for name in names if table_path(spark, folder, name) is None]
    if missing:
        raise MissingTables(f"missing tables in {folder}: {', '.join(missing)}; run the warehouse load first")


def warehouse(spark: SparkSession, folder: str):
    """(facts, cities, conditions) of the warehouse stored in `folder`."""
    require_tables(spark, folder)
    return (
        read_table(spark, folder, "fact_weather_readings"),
        read_table(spark, folder, "dim_city"),
        read_table(spark, folder, "dim_weather_condition"),
    )


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings joined to both dimensions."""
    return enriched_readings(*warehouse(spark, folder))


def feed(spark: SparkSession, folder: str, keep_city_id: bool = False) -> DataFrame:
    """The operations feed of the warehouse in `folder`."""
    return operations_feed(*warehouse(spark, folder), keep_city_id=keep_city_id)


def parsed_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw documents of `folder`, parsed and checked."""
    return parse.parse_documents(read_table(spark, folder, "raw_weather"))
