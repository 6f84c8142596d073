"""Audits, repairs, daily totals and changed alerts, on hand-made readings and against the whole history."""

import datetime as dt

import pytest
from documents import CLEAR_DAY, GOLDEN, doc, envelope
from folders import data_folder
from pyspark.sql import functions as F

from meteoflow.operators import parse, repairs, totals
from meteoflow.operators.reports import atmosphere_summary, extreme_counts, temperature_summary, wind_summary
from meteoflow.operators.star import enriched_readings
from meteoflow.plans import quality, upkeep
from meteoflow.plans.common import warehouse
from meteoflow.schemas import DIM_CITY, DIM_CONDITION, FACT_COLUMNS
from meteoflow.sources import summaries


def facts_and_raw(spark, folder):
    read = [spark.read.parquet(f"{data_folder(folder)}/{name}.parquet") for name in ("fact_weather_readings", "raw_weather")]
    return read[0], parse.parse_documents(read[1]).cache()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def odd(spark):
    return facts_and_raw(spark, "odd")


def test_reconciliation_equals_a_count_key_by_key(odd):
    fact, parsed = odd
    values = [c for c in FACT_COLUMNS if c not in ("reading_id", "city_id", "updated_at")]
    raw, stored = {}, {}
    for r in parse.valid_documents(parsed).collect():
        key, order = (r["updated_at"], r["city_id"]), (r["_airbyte_emitted_at"], r["_airbyte_ab_id"])
        if None not in key and (key not in raw or order > raw[key][0]):
            raw[key] = order, tuple(r[v] for v in values)
    for r in fact.collect():
        if r["updated_at"] and r["city_id"] is not None:
            stored.setdefault((r["updated_at"], r["city_id"]), []).append(tuple(r[v] for v in values))
    expected = {}
    for key in raw.keys() | stored.keys():
        day = expected.setdefault(key[0].date(), [0] * 5)
        both = key in raw and key in stored
        for i, counts in enumerate([key in raw, key in stored, key not in stored, key not in raw, both and raw[key][1] not in stored[key]]):
            day[i] += counts
    found = {r["day"]: list(r)[1:] for r in repairs.reconcile(parsed, fact).collect()}
    assert found == expected and sum(day[4] for day in found.values()) > 0


def test_restating_leaves_nothing_that_differs(odd):
    fact, parsed = odd
    after = repairs.restated(fact, parsed).cache()
    before = {r["day"]: r for r in repairs.reconcile(parsed, fact).collect()}
    for r in repairs.reconcile(parsed, after).collect():
        assert r["differing"] == 0 and tuple(r)[:5] == tuple(before[r["day"]])[:5]
    assert rows(after.select("reading_id", "city_id", "updated_at")) == rows(fact.select("reading_id", "city_id", "updated_at"))
    assert rows(repairs.restated(after, parsed)) == rows(after)


def test_repair_keeps_the_smallest_id_and_rows_without_a_key(spark):
    when = dt.datetime(2024, 1, 1)
    made = [("b", when, 1, 5.0), ("a", when, 1, None), ("c", when, 2, 1.0), ("d", None, 1, 1.0), ("e", None, 1, 1.0), ("f", when, None, 2.0)]
    given = spark.createDataFrame(made, "reading_id string, updated_at timestamp_ntz, city_id long, temperature double")
    from meteoflow.schemas import FACT

    fact = spark.createDataFrame([], FACT).unionByName(given, allowMissingColumns=True)
    once = repairs.without_repeats(fact)
    assert rows(once.select("reading_id", "temperature")) == [("a", None), ("c", 1.0), ("d", 1.0), ("e", 1.0), ("f", 2.0)]
    assert rows(repairs.without_repeats(once)) == rows(once)


def test_a_repaired_table_has_no_repeats_and_takes_later_loads(spark, tmp_path):
    folder, root = data_folder("sf0.001"), str(tmp_path)
    repaired = upkeep.repair_facts(spark, folder, root)
    assert list((tmp_path / "fact_weather_readings").glob("v=000001/updated_date=*"))
    assert quality.ops.duplicate_facts(repaired).count() == 0
    store = upkeep.upkeep_store(spark, folder, root)
    n = repaired.count()
    upkeep.load_documents(store, spark.read.parquet(f"{folder}/raw_weather.parquet"))
    found = repairs.reconcile(parse.parse_documents(spark.read.parquet(f"{folder}/raw_weather.parquet")), store.read("fact_weather_readings"))
    assert store.read("fact_weather_readings").count() > n and found.agg(F.sum("missing")).first()[0] == 0


def test_daily_totals_give_the_reports_of_a_full_scan(spark):
    fact, cities, conditions = warehouse(spark, data_folder("odd"))
    joined = enriched_readings(fact, cities, conditions)
    found = {r["city_name"]: r for r in totals.statistics_by_name(
        totals.daily_totals(totals.daily_parts(fact), cities, conditions), cities).collect()}
    for summary in (temperature_summary, wind_summary, atmosphere_summary):
        for row in summary(joined).collect():
            for name, value in row.asDict().items():
                own = found[row["city_name"]][name]
                assert own == value or abs(own - value) < (0.11 if name in ("avg_humidity", "avg_pressure", "avg_visibility") else 0.011), (row, own)
    counts = extreme_counts(joined.where("city_name is not null")).first()
    assert tuple(sum(r[c] for r in found.values()) for c in ("high_temperature", "high_wind", "low_visibility")) == tuple(counts)


def written(spark, folder, docs, start=0):
    """A folder with an empty warehouse and the given raw documents."""
    for name, schema in (("dim_city", DIM_CITY), ("dim_weather_condition", DIM_CONDITION)):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    envelope(spark, docs, start).write.mode("append").parquet(f"{folder}/raw_weather.parquet")
    return folder


def test_daily_totals_count_each_reading_once(spark, tmp_path, monkeypatch):
    root, folder = str(tmp_path / "wh"), written(spark, str(tmp_path / "in"), GOLDEN[:3])
    original = upkeep.TableStore.append

    def stopped(store, name, df):
        if name == "daily_totals_files":
            raise RuntimeError("stopped")
        return original(store, name, df)

    with monkeypatch.context() as patched:  # the totals are written, but not yet which files they cover
        patched.setattr(summaries.TableStore, "append", stopped)
        with pytest.raises(RuntimeError):
            upkeep.load_daily_totals(spark, folder, root)
    written(spark, folder, GOLDEN[3:], start=10)
    upkeep.load_daily_totals(spark, folder, root)
    found = {(r["city_id"], str(r["day"])): r for r in upkeep.load_daily_totals(spark, folder, root).collect()}
    assert {k: (r["readings"], r["temperature_sum"], r["wind_gust_count"], r["wind_gust_sum"], r["high_wind"]) for k, r in found.items()} == {
        (1, "2024-01-01"): (2, 66.0, 1, 6.0, 1), (2, "2024-01-01"): (2, 48.25, 0, None, 0), (3, "2024-01-01"): (1, 35.0, 1, 12.0, 0)}


def test_only_alerts_that_changed_are_told_and_none_is_lost(spark, tmp_path, monkeypatch):
    root, folder = str(tmp_path / "wh"), written(spark, str(tmp_path / "in"), GOLDEN)

    def told():
        return sorted((r["city_name"], r["alert_type"], r["change"], r["value"]) for r in upkeep.alert_changes(spark, folder, root).collect())

    assert told() == [("Alpha", "high_temperature", "raised", 36.0), ("Alpha", "high_wind", "raised", 11.0),
                      ("Alpha", "low_visibility", "raised", 2500.0), ("Beta", "high_humidity", "raised", 90.0)]
    assert told() == []
    cooler = doc(1, "Alpha", "12:00", "12:01", CLEAR_DAY, 20.0, 60, 1010, 12.0, None, None)
    written(spark, folder, [cooler], start=20)
    with monkeypatch.context() as patched:
        patched.setattr(upkeep.alerts, "alert_changes", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            upkeep.alert_changes(spark, folder, root)
    assert told() == [("Alpha", "high_temperature", "cleared", 20.0)]
    assert told() == []
