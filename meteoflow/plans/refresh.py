"""The scheduled run from polls to road alerts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from meteoflow.operators import latest, operations
from meteoflow.operators.star import operations_feed
from meteoflow.plans.common import log
from meteoflow.plans.feeder import FEEDER_TABLES, append_changes, stage_polls, sync_time
from meteoflow.plans.loading import load_documents, parsed_files, warehouse_store
from meteoflow.schemas import ENVELOPE
from meteoflow.sources.store import TableStore
from meteoflow.sources.summaries import table_files
from meteoflow.sources.tables import read_table, scratch_dir

STAGES = ("poll", "replicate", "load")
_TABLES = {"finished_stages": StructType([StructField("run", StringType()), StructField("stage", StringType())]),
           "loaded_files": StructType([StructField("file", StringType())])}


def refresh_store(spark: SparkSession, folder: str, root: str | None = None) -> TableStore:
    """All tables of the scheduled run at `root`, on top of those in `folder`."""
    store = warehouse_store(spark, root or scratch_dir(spark, "operations"), base=folder)
    store.schemas |= {**FEEDER_TABLES, **_TABLES}
    return store


def current_run(store: TableStore) -> tuple[str, set[str]]:
    """(run, its finished stages): the newest run if it stopped before its end, else a new one."""
    stages: dict[str, set[str]] = {}
    for row in store.read("finished_stages").collect():
        stages.setdefault(row["run"], set()).add(row["stage"])
    newest = max(stages, default=None)
    if newest and not stages[newest] >= set(STAGES):
        return newest, stages[newest]
    run = str(sync_time())
    record(store, run, "start")
    return run, set()


def record(store: TableStore, run: str, stage: str) -> None:
    """Note that a run has finished a stage."""
    store.append("finished_stages", store.spark.createDataFrame([(run, stage)], _TABLES["finished_stages"]).coalesce(1))


def load_new_files(store: TableStore, parsed: Callable[[DataFrame], DataFrame]) -> None:
    """Load the raw files that were not loaded yet; what a load does twice adds nothing."""
    spark, files = store.spark, table_files(store.read("raw_weather"))
    fresh = sorted(files - {row["file"] for row in store.read("loaded_files").collect()})
    if fresh:
        raw = spark.read.schema(ENVELOPE).parquet(*fresh)
        load_documents(store, raw, keep_newer_stored=True, parsed=parsed(raw))
        store.append("loaded_files", spark.createDataFrame([(file,) for file in fresh], _TABLES["loaded_files"]).coalesce(1))


def current_alerts(store: TableStore) -> DataFrame:
    """The operational alerts of the warehouse in a store."""
    feed = operations_feed(*(store.read(t) for t in ("fact_weather_readings", "dim_city", "dim_weather_condition")), keep_city_id=True)
    return operations.operational_alerts(latest.latest_snapshot(feed)).orderBy("city_name", "rule_order")


def refresh_operations(spark: SparkSession, folder: str, root: str | None = None, emitted_at: dt.datetime | None = None) -> DataFrame:
    """Stage the polls, replicate them, load the warehouse, and return the alerts that then hold.

    Each finished stage is recorded. A run that stopped is taken up after its last
    finished stage by the next call with the same `root`.
    """
    store = refresh_store(spark, folder, root)
    run, finished = current_run(store)
    with parsed_files(store) as parsed:
        work: dict[str, Callable[[], object]] = {
            "poll": lambda: stage_polls(store, *(read_table(spark, folder, t) for t in ("locations", "gazetteer", "fetched")), run),
            "replicate": lambda: append_changes(store, emitted_at, once=True, parsed=parsed),
            "load": lambda: load_new_files(store, parsed),
        }
        for stage in STAGES:
            if stage in finished:
                log.info("run %s: %s was finished before", run, stage)
                continue
            work[stage]()
            record(store, run, stage)
    return current_alerts(store)
