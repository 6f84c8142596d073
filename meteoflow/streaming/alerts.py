"""Keep the latest snapshot per city and its alerts fresh as readings arrive.

Readings are joined to the dimensions as they stand and folded into a
streaming aggregate with one state row per city name: each column keeps
its newest non-null value by (reading_time, updated_at, city_id), so a late
reading only changes a value it is newer than. Each batch adds the rows of
changed cities to the ``alert_snapshot`` table, from which the alerts follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import latest, operations
from meteoflow.operators.star import operations_feed
from meteoflow.schemas import FACT
from meteoflow.sources.store import TableStore
from meteoflow.sources.tables import read_stream, read_table, scratch_dir, table_path
from meteoflow.streaming import EVERY_MINUTE, ONCE, Trigger
from meteoflow.streaming.state import add_changes, changing, in_force


def _snapshot_schema(spark, cities, conditions):
    empty = spark.createDataFrame([], FACT)
    return latest.latest_snapshot(operations_feed(empty, cities, conditions, keep_city_id=True)).schema


def merge_snapshot(store: TableStore):
    """Batch function: put the new snapshot rows of changed cities in force."""
    def run(changed: DataFrame, batch_id: int) -> None:
        add_changes(store, "alert_snapshot", "city_name", changed, batch_id)

    return run


def alert_store(spark: SparkSession, root: str, cities: DataFrame, conditions: DataFrame) -> TableStore:
    """The TableStore holding the snapshot of every city."""
    return TableStore(spark, root, schemas={"alert_snapshot": changing(_snapshot_schema(spark, cities, conditions))})


def current_alerts(store: TableStore) -> DataFrame:
    """The alerts that hold with the readings streamed so far."""
    return operations.operational_alerts(in_force(store, "alert_snapshot", "city_name"))


def start_alerts(store: TableStore, fact_path: str, cities: DataFrame, conditions: DataFrame, checkpoint: str, trigger: Trigger = EVERY_MINUTE, max_files_per_trigger: int | None = None):
    """Start the alerting stream over the fact table at `fact_path`."""
    readings = read_stream(store.spark, fact_path, FACT, max_files_per_trigger)
    snapshot = latest.latest_snapshot(operations_feed(readings, cities, conditions, keep_city_id=True))
    writer = (
        snapshot.writeStream.outputMode("update")
        .foreachBatch(merge_snapshot(store))
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()


def stream_alerts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the folder's readings through the alerting; returns the alerts."""
    root = root or scratch_dir(spark, "stream-alerts")
    cities = read_table(spark, folder, "dim_city")
    conditions = read_table(spark, folder, "dim_weather_condition")
    store = alert_store(spark, root, cities, conditions)
    query = start_alerts(store, table_path(spark, folder, "fact_weather_readings"), cities, conditions, f"{root}/_checkpoint", ONCE)
    query.awaitTermination()
    return current_alerts(store)
