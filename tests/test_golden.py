"""The five-reading golden set through load, reports, operations and alerts."""

import pytest
from documents import GOLDEN, envelope
from pyspark.sql import functions as F

from meteoflow.operators import latest, operations, parse, reports
from meteoflow.operators.star import enriched_readings, operations_feed
from meteoflow.plans.loading import load_parsed, warehouse_store


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    store = warehouse_store(spark, str(tmp_path_factory.mktemp("golden")))
    added = load_parsed(store, parse.parse_documents(envelope(spark, GOLDEN)))
    assert added.count() == 5
    fact = store.read("fact_weather_readings")
    cities = store.read("dim_city")
    conditions = store.read("dim_weather_condition")
    return fact, cities, conditions


def by_name(df, *cols):
    return {r["city_name"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_dimensions(loaded):
    fact, cities, conditions = loaded
    assert cities.count() == 3 and conditions.count() == 3 and fact.count() == 5
    icons = {r["condition_id"]: r["icon"] for r in conditions.collect()}
    assert icons[800] == "01n"


def test_temperature_summary(loaded):
    got = by_name(reports.temperature_summary(enriched_readings(*loaded)), "readings", "avg_temp", "min_temp", "max_temp", "std_dev")
    assert got == {
        "Alpha": (2, 33.0, 30.0, 36.0, 4.24),
        "Beta": (2, 24.12, 20.0, 28.25, 5.83),
        "Gamma": (1, 35.0, 35.0, 35.0, None),
    }


def test_breakdown_wind_atmosphere(loaded):
    joined = enriched_readings(*loaded)
    rows = [tuple(r) for r in reports.condition_breakdown_ordered(joined).collect()]
    assert rows == [("Alpha", "clear sky", 2), ("Beta", "light rain", 1), ("Beta", "sand/dust whirls", 1), ("Gamma", "clear sky", 1)]
    assert by_name(reports.wind_summary(joined), "avg_wind", "max_wind", "avg_gust") == {
        "Alpha": (7.5, 11.0, 6.0), "Beta": (2.5, 3.0, None), "Gamma": (10.0, 10.0, 12.0)}
    assert by_name(reports.atmosphere_summary(joined), "avg_humidity", "avg_pressure", "avg_visibility") == {
        "Alpha": (55.0, 1011.0, 2500.0), "Beta": (85.0, 1000.5, 8500.0), "Gamma": (85.0, 1020.0, 3000.0)}


def test_latest_mixes_readings_and_breaks_ties(loaded):
    snap = latest.latest_snapshot(operations_feed(*loaded, keep_city_id=True))
    assert by_name(snap, "temperature", "visibility") == {"Alpha": (36.0, 2500), "Beta": (28.25, 9000), "Gamma": (35.0, 3000)}


def test_status_conditions_and_alerts(loaded):
    snap = latest.latest_snapshot(operations_feed(*loaded, keep_city_id=True))
    assert by_name(operations.city_status(snap), "status") == {"Alpha": ("red",), "Beta": ("green",), "Gamma": ("green",)}
    cc = by_name(operations.current_conditions(snap), "temperature_label", "description", "time_label")
    assert cc["Alpha"] == ("36.0°C", "Clear Sky", "2024-01-01 11:00 UTC")
    assert cc["Beta"][:2] == ("28.2°C", "Sand/Dust Whirls")
    alerts = operations.operational_alerts(snap)
    fired = sorted((r["city_name"], r["alert_type"]) for r in alerts.collect())
    assert fired == [("Alpha", "high_temperature"), ("Alpha", "high_wind"), ("Alpha", "low_visibility"), ("Beta", "high_humidity")]
    messages = {r["alert_type"]: r["message"] for r in alerts.filter(F.col("city_name") == "Alpha").collect()}
    assert messages["high_temperature"] == "🌡️ **Alpha** — High temperature (36.0°C). Risk of vehicle overheating."
    assert messages["high_wind"] == "💨 **Alpha** — High wind speed (11.0 m/s). Caution for large vehicles."
    assert messages["low_visibility"] == "🌫️ **Alpha** — Low visibility (2.5 km). Reduced driving safety."
    status = operations.alert_status(alerts).first()
    assert (status["alert_count"], status["all_clear"]) == (4, False)


def test_share_and_extremes(loaded):
    snap = latest.latest_snapshot(operations_feed(*loaded, keep_city_id=True))
    shares = {k: round(v[0], 2) for k, v in by_name(operations.temperature_share(snap), "share_pct").items()}
    assert shares == {"Alpha": 36.27, "Beta": 28.46, "Gamma": 35.26}
    counts = reports.extreme_counts(enriched_readings(*loaded)).first()
    assert tuple(counts) == (1, 1, 1)
    assert reports.extreme_events(enriched_readings(*loaded)).count() == 3


def test_trend_gate(loaded):
    feed = operations_feed(*loaded)
    assert operations.temperature_trend(feed).count() == 5
    assert operations.temperature_trend(feed.limit(3)).count() == 0
    assert operations.temperature_trend(feed.limit(4)).count() == 4
