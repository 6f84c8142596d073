"""Emit every reading that crosses a heat, wind or visibility threshold.

Readings are joined to the dimensions as they stand and each fired rule
becomes one row, appended through Spark's exactly-once file sink, so a
restart neither loses nor repeats events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators.reports import extreme_events
from meteoflow.operators.star import enriched_readings
from meteoflow.schemas import FACT
from meteoflow.sources.tables import read_stream, read_table, scratch_dir, table_path
from meteoflow.streaming import ONCE, Trigger


def start_extreme_events(spark: SparkSession, fact_path: str, cities: DataFrame, conditions: DataFrame, output: str, checkpoint: str, trigger: Trigger = ONCE, max_files_per_trigger: int | None = None):
    """Start the stream appending threshold crossings of new readings to `output`."""
    readings = read_stream(spark, fact_path, FACT, max_files_per_trigger)
    events = extreme_events(enriched_readings(readings, cities, conditions))
    writer = (
        events.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()


def stream_extreme_events(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the folder's readings into an event table; returns the events."""
    root = root or scratch_dir(spark, "stream-events")
    query = start_extreme_events(
        spark,
        table_path(spark, folder, "fact_weather_readings"),
        read_table(spark, folder, "dim_city"),
        read_table(spark, folder, "dim_weather_condition"),
        f"{root}/extreme_events",
        f"{root}/_checkpoint",
    )
    query.awaitTermination()
    return spark.read.schema(events_schema(spark)).parquet(f"{root}/extreme_events")


def events_schema(spark: SparkSession):
    """The schema of the event table."""
    empty = spark.createDataFrame([], FACT)
    from meteoflow.schemas import DIM_CITY, DIM_CONDITION

    return extreme_events(enriched_readings(empty, spark.createDataFrame([], DIM_CITY), spark.createDataFrame([], DIM_CONDITION))).schema
