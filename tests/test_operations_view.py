"""The operations view against plain Python over tables with nulls and repeated rows."""

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest
from folders import data_folder

from meteoflow.operators.latest import SNAPSHOT_COLUMNS, STALE_MEASURES
from meteoflow.operators.star import FEED_COLUMNS
from meteoflow.plans import dashboard

FOLDER = data_folder("odd")
RULES = {"high_temperature": ("temperature", lambda v: v > 35, 35.0), "high_wind": ("wind_speed", lambda v: v > 10, 10.0),
         "low_visibility": ("visibility", lambda v: v < 3000, 3000.0), "high_humidity": ("humidity", lambda v: v > 85, 85.0)}


def table(name):
    return pq.read_table(f"{FOLDER}/{name}.parquet").to_pylist()


def age(row):
    """Sorts older readings first, missing times before all others."""
    return tuple((row[c] is not None, row[c] or none) for c, none in
                 (("reading_time", dt.datetime.min), ("updated_at", dt.datetime.min), ("city_id", 0)))


@pytest.fixture(scope="module")
def feed():
    cities = {c["city_id"]: c for c in table("dim_city")}
    conditions = {c["condition_id"]: c for c in table("dim_weather_condition")}
    rows = []
    for fact in table("fact_weather_readings"):
        city, condition = cities.get(fact["city_id"]), conditions.get(fact["condition_id"])
        if city and condition:
            rows.append({**fact, **city, "condition_main": condition["main"], "condition_desc": condition["description"],
                         "icon": condition["icon"]})
    return rows


@pytest.fixture(scope="module")
def by_name(feed):
    names = {}
    for row in sorted(feed, key=age, reverse=True):
        if row["city_name"] is not None:
            names.setdefault(row["city_name"], []).append(row)
    return names


@pytest.fixture(scope="module")
def snapshot(spark):
    return {r["city_name"]: r for r in dashboard.latest_snapshot(spark, FOLDER).collect()}


def test_feed_has_every_joined_reading_newest_first(spark, feed):
    found = dashboard.operations_feed(spark, FOLDER).collect()
    assert Counter(str(tuple(r)) for r in found) == Counter(str(tuple(row[c] for c in FEED_COLUMNS)) for row in feed)
    times = [r["reading_time"] or dt.datetime.min for r in found]
    assert times == sorted(times, reverse=True)


def test_snapshot_has_the_newest_known_value_of_every_column(snapshot, by_name):
    assert snapshot.keys() == by_name.keys()
    for name, rows in by_name.items():
        for column in SNAPSHOT_COLUMNS:
            known = [row for row in rows if row[column] is not None]
            newest = {row[column] for row in known if age(row) == age(known[0])} or {None}
            assert snapshot[name][column] in newest, (name, column)


def test_status_and_chart_data_follow_from_the_snapshot(spark, snapshot):
    def rows(job):
        return {r["city_name"]: r for r in job(spark, FOLDER).collect()}

    status, heat, damp = rows(dashboard.city_status), rows(dashboard.temperature_comparison), rows(dashboard.humidity_wind)
    shown, share = rows(dashboard.current_conditions), rows(dashboard.temperature_share)
    warm = {name: r["temperature"] for name, r in snapshot.items() if r["temperature"] is not None and r["temperature"] >= 0}
    assert status.keys() == heat.keys() == damp.keys() == shown.keys() == snapshot.keys() and share.keys() == warm.keys()
    for name, row in snapshot.items():
        red = (row["temperature"] or 0) > 35 or (row["wind_speed"] or 0) > 10
        label = None if row["temperature"] is None else f"{row['temperature']:.1f}°C"
        assert status[name]["status"] == shown[name]["status"] == ("red" if red else "green")
        assert (heat[name]["temperature"], heat[name]["label"], heat[name]["threshold"]) == (row["temperature"], label, 35.0)
        assert shown[name]["temperature_label"] == label and damp[name]["humidity"] == row["humidity"]
    for name, value in warm.items():
        assert share[name]["share_pct"] == pytest.approx(100 * value / sum(warm.values()))


def test_alerts_follow_from_the_snapshot(spark, snapshot):
    expected = sorted((name, alert, float(row[measure]), threshold) for name, row in snapshot.items()
                      for alert, (measure, fires, threshold) in RULES.items() if row[measure] is not None and fires(row[measure]))
    found = dashboard.operational_alerts(spark, FOLDER).collect()
    assert sorted((r["city_name"], r["alert_type"], r["value"], r["threshold"]) for r in found) == expected
    assert tuple(dashboard.alert_status(spark, FOLDER).first()) == (len(expected), not expected)


def test_trend_has_every_temperature(spark, feed):
    found = dashboard.temperature_trend(spark, FOLDER).collect()
    assert Counter(map(str, map(tuple, found))) == Counter(str((r["city_name"], r["reading_time"], r["temperature"])) for r in feed)


def test_stale_values_come_from_older_readings(spark, by_name):
    expected = set()
    for name, rows in by_name.items():
        for measure in STALE_MEASURES:
            known = [row for row in rows if row[measure] is not None]
            if known and age(known[0]) != age(rows[0]):
                expected.add((name, measure, rows[0]["reading_time"], known[0]["reading_time"]))
    assert {tuple(r) for r in dashboard.stale_latest_values(spark, FOLDER).collect()} == expected
