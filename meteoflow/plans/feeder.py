"""Feeder jobs: geocode, poll, grade, merge into current state, replicate.

Jobs that write take a TableStore root; when omitted, a fresh folder under
the session's checkpoint folder is used, layered over the input folder so
the stored tables are read in place and never copied.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meteoflow.operators import ingest as ops
from meteoflow.operators import parse
from meteoflow.schemas import FEEDER_OUTCOMES, FETCHED, NEWEST_POLLS, POLL_OUTCOMES
from meteoflow.sources.store import TableStore
from meteoflow.sources.summaries import summary_of, summary_schemas
from meteoflow.sources.tables import materialize, read_table, scratch_dir, table_path, written_once
from meteoflow.sources.weather_api import http_fetcher


def _by_run(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("run", StringType())])


#: Tables that the feeder adds to those it reads.
FEEDER_TABLES = {
    "poll_outcomes": _by_run(POLL_OUTCOMES), "feeder_outcomes": _by_run(FEEDER_OUTCOMES), "accepted_polls": FETCHED,
    "rejected_polls": FETCHED, **summary_schemas("raw_newest_polls", NEWEST_POLLS),
}


def feeder_store(spark: SparkSession, folder: str, root: str | None = None) -> TableStore:
    """The tables of a feeder at `root`, on top of those in `folder`."""
    return TableStore(spark, root or scratch_dir(spark, "feeder"), base=folder, schemas=FEEDER_TABLES)


def sync_time() -> dt.datetime:
    """The current UTC time to the millisecond."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return now.replace(microsecond=now.microsecond // 1000 * 1000)


def geocode_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Each trimmed location entry with its first candidate's coordinates."""
    return ops.geocode_locations(read_table(spark, folder, "locations"), read_table(spark, folder, "gazetteer"))


def fetch_observations(
    spark: SparkSession, folder: str, fetch=None, api_key: str | None = None, url: str | None = None
) -> DataFrame:
    """Poll the weather service for every geocoded location.

    Without a `fetch` function the HTTP client is used with `url` and
    `api_key`; when either is missing every attempt fails with a reason.
    """
    return ops.fetch_observations(geocode_locations(spark, folder), fetch or http_fetcher(api_key, url))


def _fetched(spark, folder):
    return read_table(spark, folder, "fetched")


def ingest_outcomes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """OK or FAIL per recorded poll attempt, with the reason; writes accepted and rejected polls apart."""
    store, polls = feeder_store(spark, folder, root), _fetched(spark, folder)
    for name, rows in zip(("accepted_polls", "rejected_polls"), ops.split_outcomes(polls)):
        store.replace(name, rows)
    return ops.ingest_outcomes(polls)


def ingest_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Location, temperature and first description per successful poll."""
    return ops.ingest_digest(_fetched(spark, folder))


def upsert_current_state(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the recorded polls into the current-state collection; returns its new version."""
    store = feeder_store(spark, folder, root)
    store.replace("staging", ops.upsert_current_state(store.read("staging"), _fetched(spark, folder)))
    return store.read("staging")


def to_raw_envelope(spark: SparkSession, folder: str, emitted_at: dt.datetime | None = None) -> DataFrame:
    """The current-state documents wrapped in the replication envelope."""
    return ops.to_raw_envelope(read_table(spark, folder, "staging"), emitted_at or sync_time())


def _record(store: TableStore, name: str, outcomes: DataFrame, run: str) -> None:
    """Store a run's outcomes once, also when the run is taken up again after a stop."""
    rows = outcomes.withColumn("run", F.lit(run))
    store.append(name, rows.exceptAll(store.read(name).where(F.col("run") == run)))


def stage_polls(store: TableStore, locations: DataFrame, gazetteer: DataFrame, polls: DataFrame, run: str | None = None) -> DataFrame:
    """Grade the polls of geocoded locations and merge the good ones into staging.

    Only polls of locations that geocoded are considered. The outcome of every
    attempt, and of every entry that did not geocode, is added to
    `poll_outcomes`; the merged collection is written as a complete new
    version of `staging` and returned.
    """
    geocoded = ops.geocode_locations(locations, gazetteer)
    known = geocoded.filter(F.col("outcome") == "OK").select("location").distinct()
    attempts = polls.join(known, "location", "left_semi")
    nowhere = geocoded.filter(F.col("outcome") == "FAIL").select("location", "outcome", F.lit("no coordinates found").alias("error"))
    outcomes = ops.ingest_outcomes(attempts).unionByName(nowhere, allowMissingColumns=True)
    _record(store, "poll_outcomes", outcomes, run or str(sync_time()))
    store.replace("staging", ops.upsert_current_state(store.read("staging"), attempts))
    return store.read("staging")


def poll_and_stage(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The feeder run over the folder's locations and recorded poll results."""
    return stage_polls(feeder_store(spark, folder, root), read_table(spark, folder, "locations"),
                       read_table(spark, folder, "gazetteer"), _fetched(spark, folder))


def stage_responses(store: TableStore, geocoded: DataFrame, responses: DataFrame, run: str) -> DataFrame:
    """Grade the service's answers, each once, store what became of every entry, and merge the good ones into staging.

    Returns this run's outcomes.
    """
    asked = geocoded.filter(F.col("outcome") == "OK").select("lat", "lon").distinct()
    graded = materialize(ops.graded_responses(responses.join(asked, ["lat", "lon"], "left_semi")))
    outcomes = materialize(ops.feeder_outcomes(geocoded, graded))
    _record(store, "feeder_outcomes", outcomes, run)
    store.replace("staging", ops.upsert_current_state(store.read("staging"), ops.accepted_documents(graded)))
    return outcomes


def run_live_feeder(spark: SparkSession, folder: str, root: str | None = None, fetch=None, parallel_requests: int = 8) -> DataFrame:
    """Poll the weather for every configured location, stage the answers, and return what became of each entry.

    `fetch(lat, lon)` asks the service and returns (status, document, error);
    every distinct pair of coordinates is asked once. Without it the recorded
    answers in the folder's `service_responses` take the service's place.
    """
    store, run = feeder_store(spark, folder, root), str(sync_time())
    geocoded = geocode_locations(spark, folder)
    if fetch is None:
        return stage_responses(store, geocoded, read_table(spark, folder, "service_responses"), run)
    with written_once(ops.request_observations(geocoded, fetch, parallel_requests=parallel_requests), f"{store.root}/_answers") as responses:
        return stage_responses(store, geocoded, responses, run)


def location_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which city each configured location really gets its weather from."""
    return ops.location_audit(geocode_locations(spark, folder), read_table(spark, folder, "service_responses"))


def sync_full_refresh(spark: SparkSession, folder: str, root: str | None = None, emitted_at: dt.datetime | None = None) -> DataFrame:
    """Replace the raw table with a fresh envelope of the whole collection."""
    store = feeder_store(spark, folder, root)
    store.replace("raw_weather", ops.to_raw_envelope(store.read("staging"), emitted_at or sync_time()))
    return store.read("raw_weather")


def append_changes(store: TableStore, emitted_at: dt.datetime | None = None, once: bool = False,
                   parsed: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Append staged documents that are newer than what the raw table holds for their city; returns the rows added.

    A document that cannot be loaded counts for nothing in the raw table, so that each sync
    adds it again; with `once` a document that an earlier sync added is left out.

    The newest poll of each city is kept as a summary of the raw table, so
    that only raw files written since the last sync are parsed, by `parsed` if it is given.
    """
    newest = summary_of(store, "raw_newest_polls", store.read("raw_weather"),
                        lambda raw: ops.newest_raw_polls((parsed or parse.parse_documents)(raw)))
    changes = ops.to_raw_envelope(ops.incremental_changes(store.read("staging"), newest), emitted_at or sync_time())
    if once:
        changes = changes.join(store.read_appended("raw_weather").select("_airbyte_ab_id"), "_airbyte_ab_id", "left_anti")
    changes = materialize(changes)
    store.append("raw_weather", changes)
    return changes


def sync_incremental(spark: SparkSession, folder: str, root: str | None = None, emitted_at: dt.datetime | None = None) -> DataFrame:
    """Append documents newer than what the raw table holds; returns the appended rows."""
    return append_changes(feeder_store(spark, folder, root), emitted_at)


def _fetched_with_row_ref(spark, folder):
    path = table_path(spark, folder, "fetched")
    df = spark.read.schema(FETCHED).parquet(path)
    return df.withColumn("_row_ref", F.concat_ws(":", F.col("_metadata.file_name"), F.col("_metadata.row_index").cast("string")))


def polls_to_raw(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Add every successful poll to the raw table directly, once each; returns their rows."""
    store = feeder_store(spark, folder, root)
    rows = materialize(ops.polls_to_raw(_fetched_with_row_ref(spark, folder), row_ref="_row_ref"))
    store.append("raw_weather", rows.join(store.read_appended("raw_weather"), "_airbyte_ab_id", "left_anti"))
    return rows
