"""The live feeder on a small folder, with a service and a key made up for the test."""

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from meteoflow.__main__ import main
from meteoflow.plans import feeder
from meteoflow.schemas import GAZETTEER, LOCATIONS, RESPONSES, STAGING

EARLIER, LATER = dt.datetime(2025, 9, 1, 1), dt.datetime(2025, 9, 1, 2)


@pytest.fixture
def folder(spark, tmp_path):
    """Two entries share coordinates, one has none, and one city is staged."""
    tables = {
        "locations": ([(" Kavora\t",), ("Kavora",), ("Port Kavora",), ("Melun",), ("Nowhere",), ("",)], LOCATIONS),
        "gazetteer": ([("Kavora", 0, 1.5, 2.5), ("Kavora", 1, 9.0, 9.0), ("Port Kavora", 0, 1.5, 2.5), ("Melun", 0, -3.0, 0.0)], GAZETTEER),
        "staging": ([(7, EARLIER, '{"id": 7, "name": "Old", "visibility": 9000.0}')], STAGING),
        "service_responses": ([(1.5, 2.5, EARLIER, 200, '{"id": 7, "name": "kavora ", "main": {"temp": 20.50}}', None),
                               (1.5, 2.5, LATER, 200, '{"id": 7.0}', None), (9.0, 9.0, LATER, 200, '{"id": 8}', None)], RESPONSES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    return str(tmp_path / "in")


def outcomes(df):
    return sorted((r["location"], r["lat"], r["status"], r["stage"], r["outcome"], r["city_id"]) for r in df.select(
        "location", F.coalesce("lat", F.lit(0.0)).alias("lat"), F.coalesce("status", F.lit(0)).alias("status"),
        F.coalesce("stage", F.lit("")).alias("stage"), "outcome", F.coalesce("city_id", F.lit(0)).alias("city_id")).collect())


def test_every_pair_is_asked_once_and_every_entry_has_an_outcome(spark, folder, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()

    def fetch(lat, lon):
        (calls / uuid.uuid4().hex).write_text(f"{lat},{lon}")
        if lat < 0:
            raise ConnectionError("down")
        return 200, '{"id": 7, "name": "Kavora", "main": {"temp": 85.0, "x": 0.1234567890123456789012345678901234567890}}', None

    root = str(tmp_path / "out")
    expected = [("", 0.0, 0, "geocode", "FAIL", 0), ("Kavora", 1.5, 200, "", "OK", 7), ("Kavora", 1.5, 200, "", "OK", 7),
                ("Melun", -3.0, 0, "fetch", "FAIL", 0), ("Nowhere", 0.0, 0, "geocode", "FAIL", 0), ("Port Kavora", 1.5, 200, "", "OK", 7)]
    assert outcomes(feeder.run_live_feeder(spark, folder, root, fetch)) == expected
    assert sorted(p.read_text() for p in calls.iterdir()) == ["-3.0,0.0", "1.5,2.5"]
    assert outcomes(feeder.run_live_feeder(spark, folder, root, fetch)) == expected
    store = feeder.feeder_store(spark, folder, root)
    assert store.read("feeder_outcomes").count() == 12 and store.read("feeder_outcomes").select("run").distinct().count() == 2
    [city] = store.read("staging").collect()
    assert '"main":{"temp":85.0,"x":0.1234567890123456789012345678901234567890}' in city["payload"]
    assert '"visibility":9000.0' in city["payload"] and json.loads(city["payload"])["updatedAt"][-1] == "Z"
    assert not list((tmp_path / "out").glob("_answers/*"))


def test_recorded_answers_take_the_place_of_the_service(spark, folder, tmp_path):
    found = outcomes(feeder.run_live_feeder(spark, folder, str(tmp_path / "out")))
    kavora = [("Kavora", 1.5, 200, "", "OK", 7)] * 2 + [("Kavora", 1.5, 200, "fetch", "FAIL", 0)] * 2
    port = [("Port Kavora", 1.5, 200, "", "OK", 7), ("Port Kavora", 1.5, 200, "fetch", "FAIL", 0)]
    assert found == sorted([("", 0.0, 0, "geocode", "FAIL", 0), ("Nowhere", 0.0, 0, "geocode", "FAIL", 0),
                            ("Melun", -3.0, 0, "fetch", "FAIL", 0), *kavora, *port])


def test_location_audit_shows_the_city_that_answers(spark, folder):
    rows = {r["location"]: tuple(r)[1:] for r in feeder.location_audit(spark, folder).collect()}
    assert rows == {"Kavora": (2, 1.5, 2.5, 7, "kavora ", True, 2), "Port Kavora": (1, 1.5, 2.5, 7, "kavora ", False, 2),
                    "Melun": (1, -3.0, 0.0, None, None, None, None), "Nowhere": (1, None, None, None, None, None, None),
                    "": (1, None, None, None, None, None, None)}


def test_the_command_line_polls_a_service_and_keeps_the_key_to_itself(spark, folder, tmp_path, monkeypatch, capfd):
    # An invented key; the address leads nowhere, so that every request fails.
    monkeypatch.setenv("MADE_UP_KEY", "0123456789abcdef")
    root = str(tmp_path / "out")
    assert main(["feed", folder, "--root", root, "--url", "file:///no/such/service", "--key-variable", "MADE_UP_KEY"]) == 0
    stored = feeder.feeder_store(spark, folder, root).read("feeder_outcomes").collect()
    assert len(stored) == 6 and {r["outcome"] for r in stored} == {"FAIL"}
    printed = capfd.readouterr()
    assert "fetch" in printed.out and "0123456789abcdef" not in printed.out + printed.err + str(stored)


def test_places_without_coordinates_are_recorded_for_recorded_polls_too(spark, folder, tmp_path):
    # Made-up polls: one good, one of a place that is not configured.
    polls = spark.createDataFrame([("Kavora", 200, '{"id": 7, "a": 7.0}', LATER, None), ("Else", 200, '{"id": 9}', LATER, None)],
                                  "location string, status int, payload string, updated_at timestamp_ntz, error string")
    polls.write.parquet(f"{folder}/fetched.parquet")
    staged = feeder.poll_and_stage(spark, folder, str(tmp_path / "out"))
    assert [r["city_id"] for r in staged.collect()] == [7] and '"a":7.0' in staged.first()["payload"]
    stored = feeder.feeder_store(spark, folder, str(tmp_path / "out")).read("poll_outcomes").collect()
    assert sorted((r["location"], r["outcome"], r["error"] or "") for r in stored) == [
        ("", "FAIL", "no coordinates found"), ("Kavora", "OK", ""), ("Nowhere", "FAIL", "no coordinates found")]


def test_a_second_sync_parses_only_new_raw_files(spark, folder, tmp_path, monkeypatch):
    spark.createDataFrame([("r1", EARLIER, '{"id": 7, "updatedAt": "2025-08-31T00:00:00Z", "weather": [{"id": 800}]}')],
                          "_airbyte_ab_id string, _airbyte_emitted_at timestamp_ntz, _airbyte_data string").write.parquet(f"{folder}/raw_weather.parquet")
    root, parsed = str(tmp_path / "out"), []
    original = feeder.parse.parse_documents
    monkeypatch.setattr(feeder.parse, "parse_documents", lambda raw: parsed.append(raw.count()) or original(raw))
    assert feeder.sync_incremental(spark, folder, root).count() == 1
    feeder.sync_incremental(spark, folder, root)
    feeder.sync_incremental(spark, folder, root)
    assert parsed[:2] == [1, 1]
