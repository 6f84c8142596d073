"""Keeping the warehouse right: audits, repairs, running totals and changed alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from meteoflow.operators import alerts, repairs, totals
from meteoflow.plans.common import parsed_raw, warehouse
from meteoflow.plans.loading import load_documents, warehouse_store
from meteoflow.sources.store import TableStore
from meteoflow.sources.summaries import summary_of, summary_schemas, table_files
from meteoflow.sources.tables import materialize, read_table, scratch_dir

ALERT_CHANGES = StructType([
    StructField("city_name", StringType()), StructField("rule_order", IntegerType()), StructField("alert_type", StringType()),
    StructField("change", StringType()), StructField("value", DoubleType()), StructField("threshold", DoubleType())])


def upkeep_store(spark: SparkSession, folder: str, root: str | None = None) -> TableStore:
    """The warehouse at `root` on top of the folder's tables, with what upkeep remembers about it."""
    store = warehouse_store(spark, root or scratch_dir(spark, "warehouse"), base=folder)
    store.schemas |= {**summary_schemas("daily_totals", totals.PARTS), "alert_changes": ALERT_CHANGES,
                      "told_facts": StructType([StructField("file", StringType())])}
    return store


def reconcile_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, which raw readings were never stored, which facts have no raw document, and which differ."""
    return repairs.reconcile(parsed_raw(spark, folder), read_table(spark, folder, "fact_weather_readings")).orderBy("day")


def repair_facts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rewrite the fact table with one row for each city and poll time; returns the whole table."""
    store = upkeep_store(spark, folder, root)
    store.replace("fact_weather_readings", repairs.without_repeats(store.read("fact_weather_readings")))
    return store.read("fact_weather_readings")


def restate_facts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rewrite the fact table with the values of its raw documents; returns the whole table."""
    store = upkeep_store(spark, folder, root)
    store.replace("fact_weather_readings", repairs.restated(store.read("fact_weather_readings"), parsed_raw(spark, folder)))
    return store.read("fact_weather_readings")


def totals_of(store: TableStore) -> DataFrame:
    """Daily totals per city over all stored facts, of which only files not yet counted are read."""
    parts = summary_of(store, "daily_totals", store.read("fact_weather_readings"), totals.daily_parts)
    return totals.daily_totals(parts, store.read("dim_city"), store.read("dim_weather_condition"))


def load_daily_totals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the raw documents and bring the daily totals per city up to date; returns the totals."""
    store = upkeep_store(spark, folder, root)
    load_documents(store, read_table(spark, folder, "raw_weather"))
    return totals_of(store)


def report_from_totals(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The batch report's statistics per city name, from one row per city and day."""
    store = upkeep_store(spark, folder, root)
    return totals.statistics_by_name(totals_of(store), store.read("dim_city")).orderBy("city_name")


def alert_history_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, how many cities had each operational alert on their latest values of that day."""
    return alerts.alert_history_by_day(*warehouse(spark, folder)).orderBy("day")


def alert_changes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the raw documents and return the alerts that began or ended since the last time.

    The fact files whose alerts were told are remembered before the load and again
    after the changes are stored, so that a run that stops in between tells them
    the next time. After a rewrite of the fact table, all it holds counts as told.
    """
    store = upkeep_store(spark, folder, root)
    schema = store.schemas["told_facts"]

    def remember(files: set[str]) -> None:
        store.replace("told_facts", spark.createDataFrame([(file,) for file in sorted(files)], schema))

    known, files = {row["file"] for row in store.read("told_facts").collect()}, table_files(store.read("fact_weather_readings"))
    if not store.exists("told_facts") or not known <= files:
        known = files
        remember(known)
    load_documents(store, read_table(spark, folder, "raw_weather"))
    facts = store.read("fact_weather_readings")
    files = table_files(facts)

    def read(paths: set[str], told: bool) -> DataFrame:
        rows = spark.read.schema(facts.schema).parquet(*sorted(paths)) if paths else facts.limit(0)
        return rows.withColumn("told", F.lit(told))

    changes = materialize(alerts.alert_changes(read(known, True).unionByName(read(files - known, False)), store.read("dim_city"),
                                               store.read("dim_weather_condition")))
    store.replace("alert_changes", changes)
    remember(files)
    return store.read("alert_changes")
