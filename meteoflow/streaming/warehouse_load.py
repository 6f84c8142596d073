"""Load raw documents into the star schema as they arrive.

Each micro-batch is parsed once, staged, and loaded like a batch load:
rejects, then both dimensions, then the new facts. Because the fact append
skips keys already stored, a batch replayed after a failure, or a document
arriving again in a later batch, adds nothing. Dimension rows remember the
document they came from and are only replaced by newer ones, so a late old
document cannot relabel a city: the stream ends with the dimensions a
single load of all documents would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.plans.loading import load_documents, warehouse_store
from meteoflow.schemas import ENVELOPE
from meteoflow.sources.store import TableStore
from meteoflow.sources.tables import read_stream, scratch_dir, table_path
from meteoflow.streaming import ONCE, Trigger


def load_batch(store: TableStore):
    """Batch function: parse, stage and load one micro-batch of raw documents."""
    def run(batch: DataFrame, batch_id: int) -> None:
        load_documents(store, batch, keep_newer_stored=True)

    return run


def start_warehouse_load(store: TableStore, raw_path: str, checkpoint: str, trigger: Trigger = ONCE, max_files_per_trigger: int | None = None):
    """Start the stream from the raw table at `raw_path` into `store`."""
    raw = read_stream(store.spark, raw_path, ENVELOPE, max_files_per_trigger)
    writer = raw.writeStream.foreachBatch(load_batch(store)).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def stream_warehouse_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the folder's raw table into a warehouse over its stored tables.

    Runs over the data available now and returns the fact rows added.
    """
    root = root or scratch_dir(spark, "stream-warehouse")
    store = warehouse_store(spark, root, base=folder)
    query = start_warehouse_load(store, table_path(spark, folder, "raw_weather"), f"{root}/_checkpoint")
    query.awaitTermination()
    return store.read_appended("fact_weather_readings")
