"""Warehouse load: raw documents into the star schema.

The pure jobs (extract_*, upsert_*, append_readings, ...) return what a
load would produce from the tables in a folder without writing anything.
`run_load` performs the load into a TableStore:

1. parse every raw document once and write the parsed batch, which also cuts
   the lineage so a lost executor recomputes from these files, not from the
   JSON; they are removed when the load is done;
2. append rejected rows with their reason (strict mode raises first);
3. write the new city and condition dimensions as complete new versions;
4. append the new facts, partitioned by the date of their poll time.

A rerun, also after a stop part-way, adds only what is missing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from meteoflow.operators import loading as ops
from meteoflow.operators import parse
from meteoflow.operators.ingest import utc_literal
from meteoflow.plans.common import WAREHOUSE_TABLES, log, parsed_raw, require_tables
from meteoflow.schemas import AUDIT, CHECK, DIM_CITY, DIM_CONDITION, ENVELOPE, FACT_COLUMNS, REJECTS
from meteoflow.sources.store import TableStore
from meteoflow.sources.summaries import table_files
from meteoflow.sources.tables import materialize, path_exists, read_table, scratch_dir, table_path, written_once


def extract_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of the valid raw documents."""
    return parse.extract_readings(parsed_raw(spark, folder))


def extract_cities(spark: SparkSession, folder: str) -> DataFrame:
    """City attributes of the valid raw documents."""
    return parse.extract_cities(parsed_raw(spark, folder))


def extract_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Condition labels of the valid raw documents."""
    return parse.extract_conditions(parsed_raw(spark, folder))


def observation_rejects(spark: SparkSession, folder: str, root: str | None = None, strict: bool = False) -> DataFrame:
    """Write the raw rows that cannot be loaded, each with the first failed check, to the rejects table; returns it."""
    store = warehouse_store(spark, root or scratch_dir(spark, "rejects"))
    store_rejects(store, parsed_raw(spark, folder), strict)
    return store.read("observation_rejects")


def rejects_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected raw rows per reason and emit day."""
    return parse.rejects_summary(parsed_raw(spark, folder)).orderBy("emitted_day", "reason")


def distinct_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct city attribute combinations in the raw documents."""
    return parse.distinct_cities(parsed_raw(spark, folder))


def distinct_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct condition label combinations in the raw documents."""
    return parse.distinct_conditions(parsed_raw(spark, folder))


def new_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings whose key is not stored yet, repeats kept."""
    return ops.new_readings(parsed_raw(spark, folder), read_table(spark, folder, "fact_weather_readings"))


def upsert_dim_city(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the city dimension with the cities of the raw documents; returns it."""
    store = warehouse_store(spark, root or scratch_dir(spark, "warehouse"), base=folder)
    store.replace("dim_city", ops.upsert_dim_city(store.read("dim_city"), parsed_raw(spark, folder)))
    return store.read("dim_city")


def upsert_dim_condition(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the condition dimension with the conditions of the raw documents; returns it."""
    store = warehouse_store(spark, root or scratch_dir(spark, "warehouse"), base=folder)
    store.replace("dim_weather_condition", ops.upsert_dim_condition(store.read("dim_weather_condition"), parsed_raw(spark, folder)))
    return store.read("dim_weather_condition")


def append_readings(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Add the readings of the raw documents that are not stored yet, and the rejected rows; returns the facts added."""
    store = warehouse_store(spark, root or scratch_dir(spark, "warehouse"), base=folder)
    with written_once(parsed_raw(spark, folder).drop("_airbyte_data"), f"{store.root}/_parsed") as parsed:
        store_rejects(store, parsed)
        return store_facts(store, parsed)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the raw table and the three warehouse tables."""
    return ops.load_audit(*[read_table(spark, folder, name) for name in ("raw_weather",) + WAREHOUSE_TABLES])


def warehouse_check(spark: SparkSession, folder: str) -> DataFrame:
    """Presence and row count of the three warehouse tables.

    Raises naming every missing table; warns when there are no readings.
    """
    rows = []
    for name in WAREHOUSE_TABLES:
        present = table_path(spark, folder, name) is not None
        count = read_table(spark, folder, name).count() if present else None
        rows.append((name, present, count))
    require_tables(spark, folder)
    if rows[-1][2] == 0:
        log.warning("no weather readings in %s; reports will be empty", folder)
    return spark.createDataFrame(rows, CHECK)


# -- the load job ---------------------------------------------------------


SOURCES = {
    "dim_city_sources": StructType(
        [StructField("city_id", LongType()), StructField("updated_at", TimestampNTZType()), StructField("_airbyte_ab_id", StringType())]
    ),
    "dim_weather_condition_sources": StructType(
        [
            StructField("condition_id", IntegerType()),
            StructField("updated_at", TimestampNTZType()),
            StructField("city_id", LongType()),
            StructField("_airbyte_ab_id", StringType()),
        ]
    ),
}


def warehouse_store(spark: SparkSession, root: str, base: str | None = None) -> TableStore:
    """The TableStore of a warehouse."""
    return TableStore(spark, root, base=base, schemas={"observation_rejects": REJECTS, **SOURCES})


def stored_facts_of(store: TableStore, batch: DataFrame) -> DataFrame:
    """Stored facts of the poll dates that the batch has; other partitions are not read.

    The dates, at most one for each day polled, come to the driver, so that
    they prune partitions and row groups when the scan is planned.
    """
    dates = [row[0] for row in batch.select(F.to_date("updated_at")).where("updated_at is not null").distinct().collect()]
    base, own = store.layers("fact_weather_readings")
    parts = []
    if base is not None:
        first, after = (min(dates), max(dates) + dt.timedelta(days=1)) if dates else (dt.date.min, dt.date.min)
        polled = F.col("updated_at")
        parts.append(base.where((polled >= utc_literal(str(first))) & (polled < utc_literal(str(after)))))
    if own is not None:
        parts.append(own.where(F.col("updated_date").isin(dates)))
    parts = [part.select(*FACT_COLUMNS) for part in parts]
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0] if parts else store.read("fact_weather_readings")


# Per dimension: key, value columns, and the order that picks a winning document.
DIMENSIONS = {
    "dim_city": ("city_id", DIM_CITY.names, ["updated_at", "_airbyte_ab_id"]),
    "dim_weather_condition": ("condition_id", DIM_CONDITION.names, ["updated_at", "city_id", "_airbyte_ab_id"]),
}


def _upsert_dimensions(store: TableStore, parsed: DataFrame) -> None:
    """Replace the dimension rows of all keys in the batch; a batch that changes nothing writes nothing."""
    for name, winners, key in (("dim_city", ops.city_winners, "city_id"), ("dim_weather_condition", ops.condition_winners, "condition_id")):
        stored = store.read(name)
        fresh = materialize(winners(parsed).select(*stored.columns))
        if not fresh.subtract(stored).isEmpty():
            store.replace(name, ops.replace_rows(stored, fresh, key))


def _upsert_dimensions_by_source(store: TableStore, parsed: DataFrame) -> None:
    """Replace dimension rows only with documents newer than their current source.

    Each dimension keeps a companion table ``<name>_sources`` recording the
    order key of the document behind every row it wrote, so batches loaded
    one after another end with the same rows as one load of everything,
    even when an old document arrives late.
    """
    for name, (key, values, order) in DIMENSIONS.items():
        winners = ops.winners_with_source(parsed, key, values, order)
        sources = store.read(f"{name}_sources")
        stored = sources.select(key, F.struct(*order).alias("_stored"))
        newer = winners.join(stored, key, "left").filter(F.col("_stored").isNull() | (F.col("_source") > F.col("_stored")))
        fresh = materialize(newer.select(*values, *[F.col(f"_source.{o}").alias(f"_src_{o}") for o in order]))
        if fresh.isEmpty():
            continue
        store.replace(name, ops.replace_rows(store.read(name), fresh.select(*values), key))
        new_sources = fresh.select(key, *[F.col(f"_src_{o}").alias(o) for o in order])
        store.replace(f"{name}_sources", ops.replace_rows(sources, new_sources, key))


def store_rejects(store: TableStore, parsed: DataFrame, strict: bool = False) -> None:
    """Add the batch's rejected rows to the rejects table, once each; strict mode raises before anything is written."""
    rejects = parse.observation_rejects(parsed)
    if strict and not rejects.isEmpty():
        raise parse.RejectedDocuments(
            "rejected raw rows: " + "; ".join(f"{r[0]}: {r[2]}" for r in rejects.limit(5).collect())
        )
    fresh = rejects.exceptAll(store.read("observation_rejects"))
    if not fresh.isEmpty():
        store.append("observation_rejects", fresh)


def store_facts(store: TableStore, parsed: DataFrame) -> DataFrame:
    """Add the readings whose key is not stored yet; returns the rows added."""
    added = materialize(ops.append_readings(parsed, stored_facts_of(store, parse.valid_documents(parsed))))
    store.append("fact_weather_readings", added)
    return added


def load_parsed(store: TableStore, parsed: DataFrame, strict: bool = False, keep_newer_stored: bool = False) -> DataFrame:
    """Load one parsed batch into the store; returns the fact rows added.

    With `keep_newer_stored` a dimension row is only replaced by a document
    newer than the one it came from, which makes a sequence of batches
    equal to one load of all of them (used by the streaming load).
    """
    store_rejects(store, parsed, strict)
    (_upsert_dimensions_by_source if keep_newer_stored else _upsert_dimensions)(store, parsed)
    return store_facts(store, parsed)


@contextmanager
def parsed_files(store: TableStore) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that gives the parsed rows of raw files; steps that ask for the same files share one parse.

    The rows have typed columns only, not the documents, and are removed afterwards.
    """
    known: list[tuple[set[str], DataFrame]] = []
    with ExitStack() as written:

        def parsed(raw: DataFrame) -> DataFrame:
            files = table_files(raw)
            parts = [(own, rows) for own, rows in known if own <= files]
            fresh = sorted(files.difference(*[own for own, _ in parts]))
            if fresh:
                rows = parse.parse_documents(store.spark.read.schema(ENVELOPE).parquet(*fresh)).drop("_airbyte_data")
                parts.append((set(fresh), written.enter_context(written_once(rows, f"{store.root}/_parsed"))))
                known.append(parts[-1])
            return reduce(DataFrame.unionByName, [rows for _, rows in parts])

        yield parsed


def load_documents(store: TableStore, raw: DataFrame, strict: bool = False, keep_newer_stored: bool = False,
                   parsed: DataFrame | None = None) -> DataFrame:
    """Parse raw documents once and load them; returns the fact rows added.

    The parsed batch has typed columns only, not the documents, and is removed after the load.
    `parsed` has the rows of `raw` if they are parsed already.
    """
    if parsed is not None:
        return load_parsed(store, parsed, strict, keep_newer_stored)
    with written_once(parse.parse_documents(raw).drop("_airbyte_data"), f"{store.root}/_parsed") as parsed:
        return load_parsed(store, parsed, strict, keep_newer_stored)


def audit(store: TableStore, raw: DataFrame) -> DataFrame:
    """Row counts of the raw source and of the three warehouse tables of a store."""
    counts = [("raw_weather", raw.count())] + [(name, store.read(name).count()) for name in WAREHOUSE_TABLES]
    return store.spark.createDataFrame(counts, AUDIT)


def run_load(store: TableStore, raw_path: str, strict: bool = False) -> DataFrame:
    """Load the raw table at `raw_path` into `store`; returns the load audit."""
    spark = store.spark
    if not path_exists(spark, raw_path):
        log.warning("raw source %s not found; nothing loaded", raw_path)
        return audit(store, spark.createDataFrame([], ENVELOPE))
    raw = spark.read.schema(ENVELOPE).parquet(raw_path)
    load_documents(store, raw, strict)
    return audit(store, raw)


def load_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the folder's raw table into a warehouse built on its stored tables.

    The warehouse lives at `root` (a fresh folder under the checkpoint
    folder when omitted) and starts from the folder's dimension and fact
    tables without copying them.
    """
    store = warehouse_store(spark, root or scratch_dir(spark, "warehouse"), base=folder)
    raw_path = table_path(spark, folder, "raw_weather") or f"{folder}/raw_weather"
    return run_load(store, raw_path)
