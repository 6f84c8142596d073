"""Keep the current-state collection up to date as poll results arrive.

Each batch adds its accepted polls to the table ``seen_polls``, every document
once, and merges the cities it touches anew from the collection as it was
when the stream started and from all their polls. Merging knows no order of
arrival, so the result is that of one merge over everything, whatever the
batches. Only buckets of touched cities are read, and only touched cities are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.operators import ingest
from meteoflow.schemas import FETCHED, STAGING
from meteoflow.sources.store import BUCKETS, TableStore
from meteoflow.sources.tables import materialize, read_stream, scratch_dir, table_path
from meteoflow.streaming import ONCE, Trigger
from meteoflow.streaming.state import REWRITE_EVERY, add_changes, changing, in_force


def state_store(spark: SparkSession, root: str, base: str | None = None) -> TableStore:
    """The TableStore holding the polls seen and the merged cities, on top of the collection in `base`."""
    return TableStore(spark, root, base=base, schemas={"seen_polls": STAGING, "merged_cities": changing(STAGING)})


def _of(polls: DataFrame) -> DataFrame:
    """Polls as the merge takes them."""
    return polls.select(F.lit(200).alias("status"), "payload", "updated_at")


def merge_batch(store: TableStore):
    """Batch function: add the polls of a batch and merge the cities they are about."""
    def run(batch: DataFrame, batch_id: int) -> None:
        accepted, _ = ingest.split_outcomes(batch)
        polls = materialize(ingest.ranked_polls(accepted).select(*STAGING.names))
        cities = polls.select("city_id").distinct()
        buckets = [row[0] for row in cities.select(F.expr(f"pmod(hash(city_id), {BUCKETS})")).distinct().collect()]
        if not buckets:
            return
        store.append("seen_polls", polls)
        _, seen = store.layers("seen_polls")
        known = seen.where(F.col("bucket").isin(buckets)).join(cities, "city_id", "left_semi")
        before = store.read("staging").join(cities, "city_id", "left_semi")
        add_changes(store, "merged_cities", "city_id", ingest.upsert_current_state(before, _of(known)), batch_id)
        if batch_id % REWRITE_EVERY == REWRITE_EVERY - 1:
            store.replace("seen_polls", ingest.supplying_polls(_of(store.read("seen_polls"))))

    return run


def current_collection(store: TableStore) -> DataFrame:
    """The collection with everything that the stream has merged."""
    merged = in_force(store, "merged_cities", "city_id")
    return store.read("staging").join(merged, "city_id", "left_anti").unionByName(merged)


def start_current_state(store: TableStore, fetched_path: str, checkpoint: str, trigger: Trigger = ONCE, max_files_per_trigger: int | None = None):
    """Start the stream of poll results at `fetched_path` into the collection."""
    polls = read_stream(store.spark, fetched_path, FETCHED, max_files_per_trigger)
    writer = polls.writeStream.foreachBatch(merge_batch(store)).option("checkpointLocation", checkpoint)
    return trigger.apply(writer).start()


def stream_current_state(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the folder's poll results into its current-state collection."""
    root = root or scratch_dir(spark, "stream-staging")
    store = state_store(spark, root, base=folder)
    query = start_current_state(store, table_path(spark, folder, "fetched"), f"{root}/_checkpoint")
    query.awaitTermination()
    return current_collection(store)
