"""Edge cases: zero totals, missing tables, empty history, both sync modes."""

import datetime as dt
import json
import shutil

import pytest
from folders import data_folder
from documents import CLEAR_DAY, doc

from meteoflow.operators import ingest, operations
from meteoflow.plans import feeder, reports
from meteoflow.plans.common import MissingTables
from meteoflow.plans.loading import run_load, warehouse_store
from meteoflow.schemas import FACT, FETCHED, STAGING


def test_all_zero_temperatures_give_null_shares(spark):
    snapshot = spark.createDataFrame([("A", 0.0, "x"), ("B", 0.0, "y"), ("C", -1.0, "z")],
                                     "city_name STRING, temperature DOUBLE, condition_desc STRING")
    got = {r["city_name"]: r["share_pct"] for r in operations.temperature_share(snapshot).collect()}
    assert got == {"A": None, "B": None}


def test_missing_tables_are_named(spark, tmp_path):
    folder = tmp_path / "partial"
    folder.mkdir()
    shutil.copy(f"{data_folder('sf0.001')}/dim_city.parquet", folder / "dim_city.parquet")
    with pytest.raises(MissingTables, match="dim_weather_condition, fact_weather_readings"):
        reports.temperature_summary(spark, str(folder))


def test_no_readings_give_empty_reports(spark, tmp_path):
    folder = tmp_path / "empty"
    folder.mkdir()
    for name in ("dim_city", "dim_weather_condition"):
        shutil.copy(f"{data_folder('sf0.001')}/{name}.parquet", folder / f"{name}.parquet")
    spark.createDataFrame([], FACT).write.parquet(str(folder / "fact_weather_readings.parquet"))
    sections = reports.analysis_sections(spark, str(folder))
    assert sections["temperature_summary"].count() == 0
    assert tuple(sections["extreme_counts"].first()) == (0, 0, 0)
    assert tuple(sections["coverage"].first()) == (0, spark.read.parquet(f"{folder}/dim_city.parquet").count())


def _polls(spark, temps, start):
    # Three made-up polls of two cities, one hour apart.
    rows = []
    for hour, temp in enumerate(temps):
        for city in (1, 2):
            document = doc(city, f"City{city}", f"{10 + hour}:00", f"{10 + hour}:01", CLEAR_DAY, temp + city, 50, 1000, 3.0)
            payload = {k: v for k, v in document.items() if k != "updatedAt"}
            rows.append((f"City{city}", 200, json.dumps(payload), start + dt.timedelta(hours=hour, minutes=1), None))
    return [spark.createDataFrame(rows[i:i + 2], FETCHED) for i in range(0, len(rows), 2)]


def test_both_sync_modes_store_the_same_facts(spark, tmp_path):
    start = dt.datetime(2024, 1, 1, 10)
    facts = {}
    for mode in ("full", "incremental"):
        root = tmp_path / mode
        base = root / "base"
        base.mkdir(parents=True)
        spark.createDataFrame([], STAGING).write.parquet(str(base / "staging.parquet"))
        spark.createDataFrame([], "_airbyte_ab_id STRING, _airbyte_emitted_at TIMESTAMP_NTZ, _airbyte_data STRING").write.parquet(str(base / "raw_weather.parquet"))
        replica = str(root / "replica")
        warehouse = warehouse_store(spark, str(root / "warehouse"))
        for i, poll in enumerate(_polls(spark, [20.0, 21.0, 22.0], start)):
            store = feeder.feeder_store(spark, str(base), replica)
            store.replace("staging", ingest.upsert_current_state(store.read("staging"), poll))
            sync = feeder.sync_full_refresh if mode == "full" else feeder.sync_incremental
            sync(spark, str(base), replica, start + dt.timedelta(hours=i, minutes=30))
            raw_dir = str(root / f"raw-{i}.parquet")
            store.read("raw_weather").write.parquet(raw_dir)
            run_load(warehouse, raw_dir)
        stored = warehouse.read("fact_weather_readings")
        facts[mode] = sorted((r["city_id"], r["updated_at"], r["temperature"]) for r in stored.collect())
    assert facts["full"] == facts["incremental"] and len(facts["full"]) == 6
