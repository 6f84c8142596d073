"""Feeding observations in: geocoding, polling, outcomes, current state, envelopes.

The current-state collection keeps one document per city. Merging polls
into it is a shallow field-wise merge: for every top-level field the value
of the newest poll supplying it wins, an omitted field keeps its stored
value, and a supplied object replaces the stored one whole. Every field of
every document becomes one (city, field) row, the winner per row is a
``max_by`` (combined partially before the shuffle), and each city's fields
are folded back into one JSON document. No step holds more than one city's
fields at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions import casts
from meteoflow.functions.documents import integral_id, is_json_object, json_object, sent_fields, with_field
from meteoflow.functions.labels import json_string, uuid_from
from meteoflow.functions.times import iso_millis_text
from meteoflow.schemas import DOCUMENT_TEXT, RESPONSES

_WHITESPACE_EDGES = r"^\s+|\s+$"
_CREDENTIALS = r"(?i)(appid|api_?key|apikey|access_token|token|key)=[^&\s]+"


def trim_location(col):
    """Leading and trailing spaces, tabs and line breaks removed."""
    return F.regexp_replace(col, _WHITESPACE_EDGES, "")


def first_candidates(gazetteer: DataFrame) -> DataFrame:
    """Per location text, the coordinates of its lowest-ranked candidate."""
    return gazetteer.groupBy("location").agg(F.min_by(F.struct("lat", "lon"), "candidate_rank").alias("_c"))


def geocode_locations(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Each configured entry, trimmed, with its first candidate's coordinates.

    An entry with no candidate fails on its own (outcome 'FAIL') and does
    not affect the others. Repeated entries stay repeated.
    """
    trimmed = locations.select(trim_location(F.col("location")).alias("location"))
    found = trimmed.join(first_candidates(gazetteer), "location", "left")
    ok = F.col("_c").isNotNull() & (F.col("location") != "")
    return found.select(
        "location",
        F.when(ok, F.col("_c.lat")).alias("lat"),
        F.when(ok, F.col("_c.lon")).alias("lon"),
        F.when(ok, F.lit("OK")).otherwise(F.lit("FAIL")).alias("outcome"),
    )


def request_observations(
    geocoded: DataFrame, fetch, polled_at: dt.datetime | None = None, parallel_requests: int = 8
) -> DataFrame:
    """Ask the weather service once for every distinct pair of coordinates.

    `fetch(lat, lon)` returns ``(status, payload_text, error)``. The requests
    run on the executors, at most `parallel_requests` at once. Each answer is stamped with its UTC poll time (or
    `polled_at`). A task retry repeats its requests, so callers write the result
    once before using it.
    """
    wanted = geocoded.filter(F.col("outcome") == "OK").select("lat", "lon").distinct()
    columns = list(RESPONSES.names)
    in_task = min(4, parallel_requests)

    # Everything the task needs is local to it, so it runs on executors that
    # do not have this package installed.
    def call(batches):
        import datetime as _dt
        from concurrent.futures import ThreadPoolExecutor

        import pandas as pd

        def ask(pair):
            try:
                status, payload, error = fetch(*pair)
            except Exception as exc:
                status, payload, error = None, None, f"request failed: {type(exc).__name__}"
            now = polled_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            ok = status == 200 and payload is not None
            return (*pair, now, status, payload if ok else None, None if ok else error or f"HTTP {status}")

        with ThreadPoolExecutor(in_task) as pool:
            for batch in batches:
                pairs = zip(batch["lat"].astype(float), batch["lon"].astype(float))
                frame = pd.DataFrame(list(pool.map(ask, pairs)), columns=columns)
                yield frame.astype({"status": "Int32", "polled_at": "datetime64[us]"})

    return wanted.repartition(parallel_requests // in_task).mapInPandas(call, RESPONSES)


def fetch_observations(geocoded: DataFrame, fetch, polled_at: dt.datetime | None = None, parallel_requests: int = 8) -> DataFrame:
    """The answer for every distinct location that geocoded, as poll results; places that share coordinates share a request."""
    places = geocoded.filter(F.col("outcome") == "OK").select("location", "lat", "lon").distinct()
    answered = F.when(F.col("status") == 200, F.col("polled_at"))
    return places.join(request_observations(geocoded, fetch, polled_at, parallel_requests), ["lat", "lon"]).select(
        "location", "status", "payload", answered.alias("updated_at"), "error")


def graded_responses(responses: DataFrame) -> DataFrame:
    """The service's answers with city_id and outcome: OK with an observation document of a city, else FAIL."""
    city = F.when(poll_accepted(), integral_id(F.col("payload")))
    return responses.withColumn("city_id", city).withColumn("outcome", F.when(F.col("city_id").isNotNull(), "OK").otherwise("FAIL"))


def feeder_outcomes(geocoded: DataFrame, graded: DataFrame) -> DataFrame:
    """One row for every configured entry and answer for its coordinates, and one for an entry without any.

    stage tells where an entry failed: `geocode` without coordinates, `fetch`
    without a usable answer.
    """
    answers = graded.select("lat", "lon", "polled_at", "status", "outcome", "city_id")
    entries = geocoded.select("location", "lat", "lon", (F.col("outcome") == "OK").alias("_placed"))
    ok = F.coalesce(F.col("outcome") == "OK", F.lit(False))
    return entries.join(answers, ["lat", "lon"], "left").select(
        "location", "lat", "lon", "polled_at", "status",
        F.when(~F.col("_placed"), "geocode").when(~ok, "fetch").alias("stage"),
        F.when(ok, "OK").otherwise("FAIL").alias("outcome"), "city_id")


def accepted_documents(graded: DataFrame) -> DataFrame:
    """The usable answers as poll results."""
    return graded.filter("outcome = 'OK'").select(
        F.lit(None).cast("string").alias("location"), "status", "payload", F.col("polled_at").alias("updated_at"),
        F.lit(None).cast("string").alias("error"))


def location_audit(geocoded: DataFrame, responses: DataFrame) -> DataFrame:
    """Per distinct location text, the city that the service answers with, and how often that city is polled.

    The first candidate for a name can be a wrong place, or one that another entry names already.
    """
    newest = (graded_responses(responses).filter("outcome = 'OK'").groupBy("lat", "lon")
              .agg(F.max_by(F.struct("city_id", "payload"), F.struct("polled_at", "payload")).alias("_r")))
    name = F.from_json(F.col("_r.payload"), DOCUMENT_TEXT)["name"]
    served = newest.select("lat", "lon", "_r.city_id", name.alias("served_name"))
    texts = geocoded.groupBy("location", "lat", "lon").agg(F.count(F.lit(1)).alias("entries"))
    found = texts.join(served, ["lat", "lon"], "left")
    polled = found.filter("city_id is not null").groupBy("city_id").agg(F.count(F.lit(1)).alias("polled_as"))
    same = F.coalesce(F.lower("location") == F.lower(trim_location(F.col("served_name"))), F.lit(False))
    return found.join(polled, "city_id", "left").select(
        "location", "entries", "lat", "lon", "city_id", "served_name", F.when(F.col("city_id").isNotNull(), same).alias("name_matches"),
        "polled_as")


def _redact(error):
    return F.regexp_replace(error, _CREDENTIALS, "$1=<redacted>")


def poll_accepted():
    """True for polls with status 200 whose payload is an object with an integral id."""
    return (
        F.coalesce(F.col("status") == 200, F.lit(False))
        & is_json_object(F.col("payload"))
        & integral_id(F.col("payload")).isNotNull()
    )


def ingest_outcomes(fetched: DataFrame) -> DataFrame:
    """OK or FAIL per poll attempt, with the reason for failures."""
    accepted = poll_accepted()
    error = (
        F.when(accepted, F.lit(None).cast("string"))
        .when(F.col("error").isNotNull(), _redact(F.col("error")))
        .when(F.col("status").isNotNull() & (F.col("status") != 200), F.concat(F.lit("HTTP "), F.col("status").cast("string")))
        .when(F.col("status").isNull(), F.lit("no response received"))
        .otherwise(F.lit("payload is not a JSON object with an integer id"))
    )
    return fetched.select(
        "location",
        "status",
        "updated_at",
        F.when(accepted, F.lit("OK")).otherwise(F.lit("FAIL")).alias("outcome"),
        error.alias("error"),
    )


def split_outcomes(fetched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected poll rows; together they are exactly the input."""
    accepted = poll_accepted()
    return fetched.filter(accepted), fetched.filter(~accepted)


def ingest_digest(fetched: DataFrame) -> DataFrame:
    """Requested location, temperature and first description per successful poll."""
    ok = F.coalesce(F.col("status") == 200, F.lit(False)) & is_json_object(F.col("payload"))
    doc = F.from_json(F.col("payload"), DOCUMENT_TEXT, {"columnNameOfCorruptRecord": "_corrupt_record"})
    return fetched.filter(ok).select(
        "location",
        casts.to_double(doc["main"]["temp"]).alias("temperature"),
        F.get(doc["weather"], 0)["description"].alias("description"),
    )


def _rank(u: int, updated_at, tie):
    return F.struct(F.lit(u).alias("u"), updated_at.cast("timestamp_ntz").alias("updated_at"), tie.cast("int").alias("tie")).alias("rank")


def ranked_polls(updates: DataFrame) -> DataFrame:
    """Distinct accepted polls as (city_id, updated_at, payload, tie).

    tie orders the documents of one city and poll time by their text, so that
    the field rows made of them need not carry the whole document.
    """
    keyed = updates.select(integral_id(F.col("payload")).alias("city_id"), "updated_at", "payload").distinct()
    order = Window.partitionBy("city_id", "updated_at").orderBy("payload")
    return keyed.select("*", F.dense_rank().over(order).alias("tie"))


def poll_fields(polls: DataFrame) -> DataFrame:
    """(city_id, key, value, rank, updated_at) rows of ranked polls, updatedAt set from updated_at.

    Polls rank above stored fields and among themselves by poll time, then by document text.
    """
    stamp = F.when(F.col("updated_at").isNotNull(), json_string(iso_millis_text(F.col("updated_at")))).otherwise(F.lit("null"))
    others = F.filter(sent_fields(F.col("payload")), lambda f: f["key"] != F.lit("updatedAt"))
    supplied = F.concat(others, F.array(F.struct(F.lit("updatedAt").alias("key"), stamp.alias("value"))))
    return polls.select("city_id", _rank(1, F.col("updated_at"), F.col("tie")), "updated_at", F.inline(supplied)).select(
        "city_id", "key", "value", "rank", "updated_at")


def supplying_polls(updates: DataFrame) -> DataFrame:
    """The accepted polls without those of which later ones replace every field."""
    polls = ranked_polls(updates)
    newest = poll_fields(polls).groupBy("city_id", "key").agg(F.max("rank").alias("rank"))
    used = newest.select("city_id", F.col("rank.updated_at").alias("_at"), F.col("rank.tie").alias("_tie")).distinct()
    same = polls["updated_at"].eqNullSafe(used["_at"]) & (polls["tie"] == used["_tie"])
    return polls.join(used, (polls["city_id"] == used["city_id"]) & same, "left_semi").select("city_id", "updated_at", "payload")


def stored_fields(staging: DataFrame) -> DataFrame:
    """(city_id, key, value, rank) rows of the stored documents; they rank below every poll."""
    return staging.select("city_id", F.inline(sent_fields(F.col("payload")))).select(
        "city_id", "key", "value", _rank(0, F.lit(None), F.lit(None)), F.lit(None).cast("timestamp_ntz").alias("updated_at"))


def merge_fields(fields: DataFrame) -> DataFrame:
    """Winning value per (city, field), folded into one document per city."""
    winners = fields.groupBy("city_id", "key").agg(
        F.max_by("value", "rank").alias("value"),
        F.max("updated_at").alias("_polled"),
        F.max(F.col("rank.u")).alias("_updated"),
    )
    return winners.groupBy("city_id").agg(
        json_object(F.collect_list(F.struct("key", "value"))).alias("payload"),
        F.max("_polled").alias("_polled"),
        F.max("_updated").alias("_updated"),
    )


def finish_merge(staging: DataFrame, merged: DataFrame) -> DataFrame:
    """Merged documents for cities with polls; stored rows unchanged for the rest."""
    stored = staging.select("city_id", F.col("updated_at").alias("_stored_at"), F.col("payload").alias("_stored_payload"))
    joined = merged.join(stored, "city_id", "full_outer")
    touched = F.coalesce(F.col("_updated"), F.lit(0)) == 1
    return joined.select(
        "city_id",
        F.when(touched, F.coalesce(F.col("_polled"), F.col("_stored_at"))).otherwise(F.col("_stored_at")).alias("updated_at"),
        F.when(touched, F.col("payload")).otherwise(F.col("_stored_payload")).alias("payload"),
    )


def upsert_current_state(staging: DataFrame, fetched: DataFrame) -> DataFrame:
    """The current-state collection after merging the accepted polls."""
    accepted, _ = split_outcomes(fetched)
    fields = stored_fields(staging).unionByName(poll_fields(ranked_polls(accepted)))
    return finish_merge(staging, merge_fields(fields))


def to_raw_envelope(staging: DataFrame, emitted_at: dt.datetime | str) -> DataFrame:
    """Each stored document wrapped as (record id, emit time, JSON text).

    The record id is a hash of the city, poll time and document, so wrapping
    the same collection again gives the same ids.
    """
    return staging.select(
        uuid_from(F.col("city_id"), F.col("updated_at"), F.col("payload")).alias("_airbyte_ab_id"),
        utc_literal(emitted_at).alias("_airbyte_emitted_at"),
        F.col("payload").alias("_airbyte_data"),
    )


def utc_literal(value: dt.datetime | str):
    """A naive UTC time as a TIMESTAMP_NTZ literal, never through the session zone."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def polls_to_raw(fetched: DataFrame, row_ref: str | None = None) -> DataFrame:
    """Every successful poll as a raw envelope row, stamped with updatedAt.

    `row_ref` names a column identifying the input row (such as its file and
    position); it keeps the record ids of exact repeats distinct and stable.
    """
    ok = F.coalesce(F.col("status") == 200, F.lit(False)) & is_json_object(F.col("payload"))
    stamp = F.when(F.col("updated_at").isNotNull(), json_string(iso_millis_text(F.col("updated_at")))).otherwise(F.lit("null"))
    ref = F.col(row_ref) if row_ref else F.lit(None)
    return fetched.filter(ok).select(
        uuid_from(F.col("location"), F.col("updated_at"), F.col("payload"), ref).alias("_airbyte_ab_id"),
        F.col("updated_at").alias("_airbyte_emitted_at"),
        with_field(F.col("payload"), "updatedAt", stamp).alias("_airbyte_data"),
    )


def newest_raw_polls(parsed_raw: DataFrame) -> DataFrame:
    """Per city, the greatest poll time among valid raw documents."""
    return (
        parsed_raw.filter(F.col("reason").isNull() & F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(F.max("updated_at").alias("updated_at"))
    )


def incremental_changes(staging: DataFrame, newest: DataFrame) -> DataFrame:
    """Stored documents newer than the newest poll that the raw table holds for their city.

    `newest` can have several rows for a city.
    """
    latest = newest.groupBy("city_id").agg(F.max("updated_at").alias("_raw_latest"))
    return (
        staging.join(latest, "city_id", "left")
        .filter(F.col("_raw_latest").isNull() | (F.col("updated_at") > F.col("_raw_latest")))
        .select(*staging.columns)
    )
