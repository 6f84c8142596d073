"""Geocoding, poll grading, the shallow current-state merge and envelopes."""

import datetime as dt
import json

from folders import data_folder
from pyspark.sql import functions as F

from meteoflow.operators import ingest
from meteoflow.plans import feeder
from meteoflow.schemas import FETCHED, GAZETTEER, LOCATIONS, STAGING


def _strict_json(text):
    def no_constants(token):
        raise ValueError(token)

    try:
        value = json.loads(text, parse_constant=no_constants)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _integral_id(doc):
    raw = doc.get("id")
    if isinstance(raw, bool):
        return None
    if isinstance(raw, int):
        return raw
    if isinstance(raw, str) and raw.lstrip("-").isdigit() and raw[:1] != "+":
        return int(raw)
    return None


def _iso(ts):
    return None if ts is None else ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z"


def brute_force_merge(staging_rows, fetched_rows):
    """The merge rule applied record by record in plain Python."""
    state = {}
    for city_id, updated_at, payload in staging_rows:
        doc = _strict_json(payload) or {}
        state[city_id] = {"stored_at": updated_at, "payload": payload, "touched": False, "polled": None,
                          "fields": {k: ((0, False, dt.datetime.min, ""), v) for k, v in doc.items()}}
    for _, status, payload, updated_at, _ in fetched_rows:
        doc = _strict_json(payload) if status == 200 else None
        if doc is None or _integral_id(doc) is None:
            continue
        city = _integral_id(doc)
        entry = state.setdefault(city, {"stored_at": None, "payload": None, "touched": False, "polled": None, "fields": {}})
        entry["touched"] = True
        if updated_at is not None and (entry["polled"] is None or updated_at > entry["polled"]):
            entry["polled"] = updated_at
        rank = (1, updated_at is not None, updated_at or dt.datetime.min, payload)
        supplied = {k: v for k, v in doc.items() if k != "updatedAt"}
        supplied["updatedAt"] = _iso(updated_at)
        for key, value in supplied.items():
            if key not in entry["fields"] or rank > entry["fields"][key][0]:
                entry["fields"][key] = (rank, value)
    out = {}
    for city, entry in state.items():
        if entry["touched"]:
            out[city] = (entry["polled"] or entry["stored_at"], {k: v for k, (_, v) in entry["fields"].items()})
        else:
            out[city] = (entry["stored_at"], _strict_json(entry["payload"]) if entry["payload"] else None)
    return out


def test_shallow_merge_matches_brute_force(spark):
    folder = data_folder("odd")
    staging = spark.read.parquet(f"{folder}/staging.parquet")
    fetched = spark.read.parquet(f"{folder}/fetched.parquet")
    expected = brute_force_merge([tuple(r) for r in staging.collect()], [tuple(r) for r in fetched.collect()])
    got = {r["city_id"]: (r["updated_at"], _strict_json(r["payload"]) if r["payload"] else None)
           for r in ingest.upsert_current_state(staging, fetched).collect()}
    assert got.keys() == expected.keys()
    bad = [c for c in got if got[c] != expected[c]]
    assert not bad, [(c, got[c], expected[c]) for c in bad[:2]]


def test_merge_keeps_omitted_fields_and_replaces_objects(spark):
    stored = '{"_id": "abc", "id": 1, "visibility": 9000, "wind": {"speed": 3.0, "gust": 7.0}, "updatedAt": "old"}'
    staging = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 10), stored)], STAGING)
    # Poll results made up for the test.
    polls = spark.createDataFrame(
        [
            ("Alpha", 200, '{"id": 1, "wind": {"speed": 5.0}, "name": "Alpha", "extra": null}', dt.datetime(2024, 1, 1, 11, 0, 0, 250000), None),
            ("Alpha", 200, '{"id": "1", "name": "Older"}', dt.datetime(2024, 1, 1, 10, 30), None),
            ("Alpha", 500, None, None, "Weather fetch failed for Alpha: HTTP 500"),
        ],
        FETCHED,
    )
    row = ingest.upsert_current_state(staging, polls).first()
    doc = json.loads(row["payload"])
    assert row["updated_at"] == dt.datetime(2024, 1, 1, 11, 0, 0, 250000)
    assert doc == {"_id": "abc", "id": 1, "visibility": 9000, "wind": {"speed": 5.0}, "name": "Alpha",
                   "extra": None, "updatedAt": "2024-01-01T11:00:00.250Z"}


def test_outcomes_split_adds_up(spark):
    fetched = spark.read.parquet(f"{data_folder('odd')}/fetched.parquet")
    accepted, rejected = ingest.split_outcomes(fetched)
    assert accepted.count() + rejected.count() == fetched.count()
    outcomes = ingest.ingest_outcomes(fetched)
    assert outcomes.filter("outcome = 'FAIL' and (error is null or error = '')").count() == 0
    assert outcomes.filter("outcome = 'OK'").count() == accepted.count()


def test_credentials_never_reach_the_error_text(spark):
    # An invented key, for the test only.
    rows = [("Alpha", 401, None, None, "GET /weather?lat=1&lon=2&appid=0123456789abcdef failed")]
    error = ingest.ingest_outcomes(spark.createDataFrame(rows, FETCHED)).first()["error"]
    assert "0123456789abcdef" not in error and "appid=<redacted>" in error


def test_geocoding_trims_and_matches_exactly(spark):
    locations = spark.createDataFrame([(" Kavora\t",), ("kavora",), ("",), ("Kavora",), ("Nowhere",)], LOCATIONS)
    gazetteer = spark.createDataFrame([("Kavora", 1, 2.0, 2.0), ("Kavora", 0, 1.0, 1.0)], GAZETTEER)
    rows = [tuple(r) for r in ingest.geocode_locations(locations, gazetteer).collect()]
    assert sorted(rows, key=str) == sorted(
        [("Kavora", 1.0, 1.0, "OK"), ("kavora", None, None, "FAIL"), ("", None, None, "FAIL"),
         ("Kavora", 1.0, 1.0, "OK"), ("Nowhere", None, None, "FAIL")], key=str)


def test_fetch_isolates_failures(spark):
    geocoded = spark.createDataFrame([("A", 1.0, 1.0, "OK"), ("B", 2.0, 2.0, "OK"), ("C", None, None, "FAIL")],
                                     "location STRING, lat DOUBLE, lon DOUBLE, outcome STRING")

    def fetch(lat, lon):
        if lat == 2.0:
            raise ConnectionError("boom")
        return 200, '{"id": 5, "main": {"temp": 20.0}}', None

    rows = {r["location"]: r for r in ingest.fetch_observations(geocoded, fetch, parallel_requests=2).collect()}
    assert set(rows) == {"A", "B"}
    assert rows["A"]["status"] == 200 and rows["A"]["updated_at"] is not None
    assert rows["B"]["status"] is None and rows["B"]["error"] == "request failed: ConnectionError"


def test_envelope_ids_are_stable_and_distinct(spark):
    folder = data_folder("odd")
    first = feeder.to_raw_envelope(spark, folder, dt.datetime(2025, 9, 1, 12))
    second = feeder.to_raw_envelope(spark, folder, dt.datetime(2025, 9, 1, 12))
    assert first.select("_airbyte_ab_id").distinct().count() == first.count()
    assert sorted(first.collect()) == sorted(second.collect())
    staging = spark.read.parquet(f"{folder}/staging.parquet")
    assert sorted(r[0] for r in first.select("_airbyte_data").collect()) == sorted(r[0] for r in staging.select("payload").collect())


def test_polls_to_raw_keeps_repeats_apart(spark, tmp_path):
    folder = data_folder("odd")
    a = feeder.polls_to_raw(spark, folder, str(tmp_path / "a"))
    b = feeder.polls_to_raw(spark, folder, str(tmp_path / "b"))
    assert a.count() == a.select("_airbyte_ab_id").distinct().count()
    assert sorted(r[0] for r in a.select("_airbyte_ab_id").collect()) == sorted(r[0] for r in b.select("_airbyte_ab_id").collect())
    docs = [json.loads(r["_airbyte_data"]) for r in a.limit(20).collect()]
    assert all(d["updatedAt"].endswith("Z") and len(d["updatedAt"]) == 24 for d in docs)


def test_incremental_sync_first_copies_all_then_nothing(spark, tmp_path):
    folder = data_folder("sf0.001")
    root = str(tmp_path)
    staging = spark.read.parquet(f"{folder}/staging.parquet")
    empty = tmp_path / "empty"
    empty.mkdir()
    for name in ("staging",):
        staging.write.parquet(str(empty / f"{name}.parquet"))
    spark.createDataFrame([], "_airbyte_ab_id STRING, _airbyte_emitted_at TIMESTAMP_NTZ, _airbyte_data STRING").write.parquet(str(empty / "raw_weather.parquet"))
    first = feeder.sync_incremental(spark, str(empty), root)
    assert first.count() == staging.count()
    again = feeder.sync_incremental(spark, str(empty), root)
    assert again.count() == 0


def test_full_refresh_replaces_the_raw_table(spark, tmp_path):
    folder = data_folder("sf0.001")
    out = feeder.sync_full_refresh(spark, folder, str(tmp_path), dt.datetime(2025, 9, 2))
    staging = spark.read.parquet(f"{folder}/staging.parquet")
    assert out.count() == staging.count()
    assert out.filter(F.col("_airbyte_emitted_at") != F.lit("2025-09-02 00:00:00").cast("timestamp_ntz")).count() == 0


def test_same_time_polls_break_ties_by_document_text(spark):
    when = dt.datetime(2024, 1, 1, 12)
    # Two made-up polls of one city at the same poll time, plus an exact copy.
    polls = spark.createDataFrame(
        [
            ("A", 200, '{"id": 1, "name": "Zeta", "wind": {"speed": 1.0}}', when, None),
            ("A", 200, '{"id": 1, "name": "Alpha", "visibility": 500}', when, None),
            ("A", 200, '{"id": 1, "name": "Alpha", "visibility": 500}', when, None),
        ],
        FETCHED,
    )
    staging = spark.createDataFrame([], STAGING)
    doc = json.loads(ingest.upsert_current_state(staging, polls).first()["payload"])
    # '{"id": 1, "name": "Zeta"...' is the greater text, so it wins the fields both supply.
    assert doc["name"] == "Zeta" and doc["visibility"] == 500 and doc["wind"] == {"speed": 1.0}
