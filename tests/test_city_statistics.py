"""Per-city statistics against results worked out by hand; all rows are made up for the tests."""

import datetime as dt

import pytest

from meteoflow.operators import reports
from meteoflow.operators.star import newest_first, readings_of_known_conditions

DAY = dt.datetime(2024, 5, 1)


@pytest.fixture()
def tables(spark):
    rows = [(1, 800, DAY, 10.0), (1, 800, DAY + dt.timedelta(minutes=30), 14.0), (1, 800, DAY + dt.timedelta(days=1), None),
            (1, 999, DAY, 50.0), (1, None, DAY, 50.0), (1, 800, None, 12.0), (2, 800, DAY, 7.0), (3, 800, DAY, 1.0), (None, 800, DAY, 1.0)]
    fact = spark.createDataFrame(rows, "city_id bigint, condition_id int, reading_time timestamp_ntz, temperature double")
    # City 2 has two dimension rows, city 3 none.
    cities = spark.createDataFrame([(1, "A"), (2, "B"), (2, "B"), (4, "D"), (None, "N")], "city_id bigint, city_name string")
    return readings_of_known_conditions(fact, spark.createDataFrame([(800,), (801,)], "condition_id int")), cities


def listed(df):
    return sorted(tuple(r) for r in df.collect())


def test_summary_by_city_id(tables):
    assert listed(reports.temperature_summary_by_city_id(*tables)) == [
        (1, "A", 3, 12.0, 10.0, 14.0, 2.0), (2, "B", 2, 7.0, 7.0, 7.0, 0.0)]


def test_daily_summary_counts_readings_without_temperature(tables):
    assert listed(reports.daily_city_summary(*tables)) == [
        (1, "A", DAY.date(), 2, 10.0, 14.0, 12.0), (1, "A", dt.date(2024, 5, 2), 1, None, None, None), (2, "B", DAY.date(), 2, 7.0, 7.0, 7.0)]


def test_hourly_profile_counts_temperatures(tables):
    assert listed(reports.hourly_temperature_profile(*tables)) == [(1, "A", 0, 2, 12.0, 2.83), (2, "B", 0, 2, 7.0, 0.0)]


def test_equal_times_are_ordered_by_poll_time_and_city(spark):
    rows = [(DAY, DAY, "B"), (None, DAY, "C"), (DAY, DAY, "A"), (DAY, DAY + dt.timedelta(hours=1), "D")]
    feed = spark.createDataFrame(rows, "reading_time timestamp_ntz, updated_at timestamp_ntz, city_name string")
    assert [r["city_name"] for r in newest_first(feed).collect()] == ["D", "A", "B", "C"]
