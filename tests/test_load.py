"""Warehouse loads: idempotent, batching-independent, strict and partial runs."""

import pytest
from folders import data_folder
from documents import CLEAR_DAY, GOLDEN, doc, envelope
from pyspark.sql import functions as F

from meteoflow.operators import loading, parse
from meteoflow.plans import loading as plans
from meteoflow.plans.loading import load_parsed, run_load, stored_facts_of, warehouse_store
from meteoflow.schemas import FACT_COLUMNS


def keys(df):
    return sorted((str(r["city_id"]), str(r["updated_at"])) for r in df.select("city_id", "updated_at").collect())


def test_second_load_adds_nothing_and_ids_are_stable(spark, scratch):
    store = warehouse_store(spark, scratch)
    raw = envelope(spark, GOLDEN)
    first = load_parsed(store, parse.parse_documents(raw))
    ids = {r["reading_id"] for r in first.collect()}
    assert len(ids) == 5 and all(len(i) == 36 and i.count("-") == 4 and i == i.lower() for i in ids)
    second = load_parsed(store, parse.parse_documents(raw))
    assert second.count() == 0
    assert store.read("fact_weather_readings").count() == 5
    assert {r["reading_id"] for r in store.read("fact_weather_readings").collect()} == ids


def test_repeats_in_one_batch_are_stored_once(spark, scratch):
    store = warehouse_store(spark, scratch)
    raw = envelope(spark, GOLDEN + GOLDEN[:2], emitted="2024-01-03 00:00:00")
    p = parse.parse_documents(raw)
    assert loading.new_readings(p, store.read("fact_weather_readings")).count() == 7
    assert load_parsed(store, p).count() == 5


def test_latest_emitted_copy_gives_the_values(spark):
    early = envelope(spark, [GOLDEN[0]], start=0, emitted="2024-01-02 00:00:00")
    changed = dict(GOLDEN[0], main=dict(GOLDEN[0]["main"], temp=31.5))
    late = envelope(spark, [changed], start=1, emitted="2024-01-05 00:00:00")
    nothing_stored = spark.createDataFrame([], "city_id BIGINT, updated_at TIMESTAMP_NTZ")
    added = loading.append_readings(parse.parse_documents(early.unionByName(late)), nothing_stored)
    assert [r["temperature"] for r in added.collect()] == [31.5]


def test_overlapping_batches_match_one_load(spark, tmp_path):
    folder = data_folder("sf0.01")
    raw = spark.read.parquet(f"{folder}/raw_weather.parquet")
    cut_a, cut_b = "2025-08-05", "2025-07-25"
    once = warehouse_store(spark, str(tmp_path / "once"), base=folder)
    load_parsed(once, parse.parse_documents(raw))
    twice = warehouse_store(spark, str(tmp_path / "twice"), base=folder)
    load_parsed(twice, parse.parse_documents(raw.filter(F.col("_airbyte_emitted_at") < cut_a)))
    load_parsed(twice, parse.parse_documents(raw.filter(F.col("_airbyte_emitted_at") >= cut_b)))
    assert keys(once.read("fact_weather_readings")) == keys(twice.read("fact_weather_readings"))
    assert once.read("fact_weather_readings").count() == twice.read("fact_weather_readings").count()


def test_load_audit_counts_and_rerun(spark, tmp_path):
    folder = data_folder("sf0.001")
    store = warehouse_store(spark, str(tmp_path), base=folder)
    raw_path = f"{folder}/raw_weather.parquet"
    first = {r["table_name"]: r["row_count"] for r in run_load(store, raw_path).collect()}
    second = {r["table_name"]: r["row_count"] for r in run_load(store, raw_path).collect()}
    assert first == second
    stored = spark.read.parquet(f"{folder}/fact_weather_readings.parquet").count()
    added = loading.append_readings(parse.parse_documents(spark.read.parquet(raw_path)), spark.read.parquet(f"{folder}/fact_weather_readings.parquet")).count()
    assert first["fact_weather_readings"] == stored + added
    assert store.read("observation_rejects").count() == parse.observation_rejects(parse.parse_documents(spark.read.parquet(raw_path))).count()
    # facts are partitioned by poll date
    assert list((tmp_path / "fact_weather_readings").glob("v=*/updated_date=*"))


def test_strict_mode_raises_before_writing(spark, scratch):
    store = warehouse_store(spark, scratch)
    raw = envelope(spark, GOLDEN + [doc(9, "Bad", "10:00", "10:01", CLEAR_DAY, 1.0, 1, 1, 1.0, weather=[])])
    with pytest.raises(parse.RejectedDocuments):
        load_parsed(store, parse.parse_documents(raw), strict=True)
    assert store.read("fact_weather_readings").count() == 0 and store.current_version("dim_city") is None


def test_missing_raw_loads_nothing(spark, scratch):
    store = warehouse_store(spark, scratch)
    audit = {r["table_name"]: r["row_count"] for r in run_load(store, f"{scratch}/no-such-table").collect()}
    assert audit == {"raw_weather": 0, "dim_city": 0, "dim_weather_condition": 0, "fact_weather_readings": 0}


def test_rename_relabels_history(spark, scratch):
    store = warehouse_store(spark, scratch)
    load_parsed(store, parse.parse_documents(envelope(spark, GOLDEN)))
    renamed = dict(GOLDEN[1], name="Alpha City", updatedAt="2024-01-01T12:01:00.000Z")
    load_parsed(store, parse.parse_documents(envelope(spark, [renamed], start=10)))
    names = {r["city_name"] for r in store.read("dim_city").filter("city_id = 1").collect()}
    assert names == {"Alpha City"}


def test_fact_columns_are_the_table_schema(spark, scratch):
    store = warehouse_store(spark, scratch)
    added = load_parsed(store, parse.parse_documents(envelope(spark, GOLDEN)))
    assert added.columns == FACT_COLUMNS


def test_a_second_load_reads_only_the_dates_of_its_batch(spark, scratch):
    store = warehouse_store(spark, scratch)
    load_parsed(store, parse.parse_documents(envelope(spark, GOLDEN)))
    later = [dict(GOLDEN[0], updatedAt=f"2024-01-0{day}T09:00:00.000Z") for day in (2, 3, 4)]
    load_parsed(store, parse.parse_documents(envelope(spark, later, start=10)))
    batch = parse.parse_documents(envelope(spark, [later[1]], start=20))
    stored = stored_facts_of(store, batch)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(updated_date" in plan or "PartitionFilters: [updated_date" in plan
    assert {str(r["updated_at"])[:10] for r in stored.collect()} == {"2024-01-03"}
    assert load_parsed(store, batch).count() == 0


def test_a_load_leaves_no_parsed_copies(spark, tmp_path):
    raw = tmp_path / "raw"
    envelope(spark, GOLDEN).write.parquet(str(raw))
    run_load(warehouse_store(spark, str(tmp_path / "wh")), str(raw))
    assert not [p for p in (tmp_path / "wh").glob("_parsed/*")]


def test_writing_jobs_write_what_they_return(spark, tmp_path):
    folder = data_folder("odd")
    root = str(tmp_path)
    cities, conditions = plans.upsert_dim_city(spark, folder, root), plans.upsert_dim_condition(spark, folder, root)
    added, rejects = plans.append_readings(spark, folder, root), plans.observation_rejects(spark, folder, root)
    store = warehouse_store(spark, root, base=folder)
    assert keys(store.read_appended("fact_weather_readings")) == keys(added) and added.count() > 0
    for name, returned in (("dim_city", cities), ("dim_weather_condition", conditions), ("observation_rejects", rejects)):
        assert sorted(store.read(name).collect(), key=str) == sorted(returned.collect(), key=str) and returned.count() > 0
    assert plans.append_readings(spark, folder, root).count() == 0
    assert plans.observation_rejects(spark, folder, root).count() == rejects.count()
