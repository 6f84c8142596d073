"""The scheduled run from polls to alerts: stopped after any stage, it ends the same."""

import datetime as dt
import json

import pytest
from documents import GOLDEN, envelope

from meteoflow.operators import parse
from meteoflow.plans import refresh
from meteoflow.schemas import DIM_CITY, DIM_CONDITION, FACT, FETCHED, GAZETTEER, LOCATIONS, STAGING

TABLES = ("staging", "poll_outcomes", "raw_weather", "dim_city", "dim_weather_condition", "fact_weather_readings", "observation_rejects")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up polls of three cities, one of them failing, one that the load rejects; one earlier raw document."""
    def poll(place, document, hour):
        payload = json.dumps({k: v for k, v in document.items() if k != "updatedAt"})
        return place, 200, payload, dt.datetime(2024, 1, 1, hour), None

    tables = {
        "locations": ([("Alpha",), ("Beta",), ("Gamma",), ("Nowhere",)], LOCATIONS),
        "gazetteer": ([(name, 0, float(i), 0.0) for i, name in enumerate(("Alpha", "Beta", "Gamma"))], GAZETTEER),
        "fetched": ([poll("Alpha", GOLDEN[1], 12), poll("Beta", {**GOLDEN[3], "weather": []}, 12),
                     ("Gamma", 500, None, None, "HTTP 500")], FETCHED),
        "staging": ([], STAGING), "dim_city": ([], DIM_CITY), "dim_weather_condition": ([], DIM_CONDITION), "fact_weather_readings": ([], FACT),
    }
    path = str(tmp_path_factory.mktemp("tables"))
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    envelope(spark, GOLDEN[2:4]).write.parquet(f"{path}/raw_weather.parquet")
    return path


def state(spark, folder, root):
    """All tables, but for the run's own time and the time of replication."""
    store = refresh.refresh_store(spark, folder, root)
    return {name: sorted((tuple(r) for r in store.read(name).drop("run", "_airbyte_emitted_at").collect()), key=str) for name in TABLES}


@pytest.fixture(scope="module")
def whole(spark, folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("whole"))
    return sorted(tuple(r) for r in refresh.refresh_operations(spark, folder, root).collect()), state(spark, folder, root), root


def test_alerts_follow_from_the_polls_that_load(spark, folder, whole):
    alerts, tables, root = whole
    assert [(a[0], a[2], a[3]) for a in alerts] == [("Alpha", "high_temperature", 36.0), ("Alpha", "high_wind", 11.0), ("Beta", "high_humidity", 90.0)]
    assert len(tables["fact_weather_readings"]) == 3 and len(tables["observation_rejects"]) == 1 and len(tables["poll_outcomes"]) == 4
    again = sorted(tuple(r) for r in refresh.refresh_operations(spark, folder, root).collect())
    after = state(spark, folder, root)
    assert again == alerts and all(after[name] == tables[name] for name in ("staging", "fact_weather_readings", "dim_city"))


@pytest.mark.parametrize("place", ["stage_polls", "append_changes", "load_documents"])
@pytest.mark.parametrize("moment", ["before", "after"])
def test_a_run_that_stops_is_taken_up_again(spark, folder, whole, tmp_path, monkeypatch, place, moment):
    original = getattr(refresh, place)

    def stopped(*args, **kwargs):
        if moment == "after":
            original(*args, **kwargs)
        raise RuntimeError("stopped")

    root = str(tmp_path)
    with monkeypatch.context() as patched:
        patched.setattr(refresh, place, stopped)
        with pytest.raises(RuntimeError):
            refresh.refresh_operations(spark, folder, root)
    alerts = sorted(tuple(r) for r in refresh.refresh_operations(spark, folder, root).collect())
    assert (alerts, state(spark, folder, root)) == whole[:2]


def test_a_run_parses_each_raw_file_once(spark, folder, whole, tmp_path, monkeypatch):
    original, files = parse.parse_documents, []

    def noted(raw):
        files.extend(raw.inputFiles())
        return original(raw)

    monkeypatch.setattr(parse, "parse_documents", noted)
    alerts = sorted(tuple(r) for r in refresh.refresh_operations(spark, folder, str(tmp_path)).collect())
    assert (alerts, state(spark, folder, str(tmp_path))) == whole[:2]
    assert files and len(files) == len(set(files))
