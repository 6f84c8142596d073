"""Data-quality reports checked against brute-force versions."""

import datetime as dt

import pandas as pd

import pytest
from folders import data_folder

from meteoflow.operators import quality


def brute_force_gaps(pdf, max_hours):
    out = []
    pdf = pdf.dropna(subset=["city_id", "updated_at"]).drop_duplicates(["city_id", "updated_at"])
    for city, group in pdf.groupby("city_id"):
        times = sorted(group["updated_at"])
        for a, b in zip(times, times[1:]):
            hours = (b - a).total_seconds() / 3600
            if hours > max_hours:
                out.append((int(city), a.to_pydatetime(), b.to_pydatetime(), round(hours, 9)))
    return sorted(out)


@pytest.mark.parametrize("folder,max_hours", [("odd", 3.0), ("sf0.01", 2.0), ("sf0.01", 30.0)])
def test_poll_gaps_match_brute_force(spark, folder, max_hours):
    fact = spark.read.parquet(f"{data_folder(folder)}/fact_weather_readings.parquet")
    got = sorted((r[0], r[1], r[2], round(r[3], 9)) for r in quality.poll_gaps(fact, max_hours).collect())
    want = brute_force_gaps(fact.select("city_id", "updated_at").toPandas(), max_hours)
    assert got == want and len(got) > 0


def test_poll_gaps_ignore_the_session_zone(spark):
    fact = spark.read.parquet(f"{data_folder('odd')}/fact_weather_readings.parquet")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        in_new_york = sorted(tuple(r) for r in quality.poll_gaps(fact, 3.0).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert in_new_york == sorted(tuple(r) for r in quality.poll_gaps(fact, 3.0).collect())


def test_poll_gaps_small_cases(spark):
    # Poll times made up for the test: gaps of 1h, 5h, exactly 3h, and a NULL.
    base = dt.datetime(2024, 1, 1)
    times = [base, base + dt.timedelta(hours=1), base + dt.timedelta(hours=6), base + dt.timedelta(hours=9), None]
    fact = spark.createDataFrame([(1, t) for t in times] + [(2, base)], "city_id BIGINT, updated_at TIMESTAMP_NTZ")
    got = [(r[0], r[1], r[2], r[3]) for r in quality.poll_gaps(fact, 3.0).collect()]
    assert got == [(1, base + dt.timedelta(hours=1), base + dt.timedelta(hours=6), 5.0)]


def test_poll_gaps_across_a_daylight_saving_change(spark):
    # Made-up polls on both sides of the 2024-03-10 spring-forward hour in New York.
    times = [dt.datetime(2024, 3, 10, 0, 0), dt.datetime(2024, 3, 10, 5, 0)]
    fact = spark.createDataFrame([(1, t) for t in times], "city_id BIGINT, updated_at TIMESTAMP_NTZ")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r["gap_hours"] for r in quality.poll_gaps(fact, 3.0).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [5.0]


def brute_force_periods(pdf):
    rules = [("high_temperature", "temperature", lambda v: v > 35, max),
             ("high_wind", "wind_speed", lambda v: v > 10, max),
             ("low_visibility", "visibility", lambda v: v < 3000, min)]
    pdf = pdf.dropna(subset=["city_id", "reading_time"]).copy()
    pdf["_ua"] = pdf["updated_at"].fillna(pd.Timestamp.min)
    out = []
    for city, group in pdf.groupby("city_id"):
        group = group.sort_values(["reading_time", "_ua", "reading_id"], kind="mergesort")
        for alert, measure, fires, peak in rules:
            run = []
            for rec in list(group.itertuples(index=False)) + [None]:
                value = None if rec is None else getattr(rec, measure)
                ok = rec is not None and value is not None and not pd.isna(value) and fires(value)
                if ok:
                    run.append(rec)
                elif run:
                    out.append((int(city), alert, run[0].reading_time.to_pydatetime(), run[-1].reading_time.to_pydatetime(),
                                len(run), float(peak(getattr(r, measure) for r in run))))
                    run = []
    return sorted(out)


@pytest.mark.parametrize("folder,hours", [("odd", 1.0), ("odd", 24.0), ("sf0.01", 6.0), ("sf0.01", 5000.0)])
def test_alert_periods_match_brute_force(spark, folder, hours):
    from meteoflow.operators.reports import alert_periods
    from meteoflow.operators.star import enriched_readings, readings_of_known_conditions

    where = data_folder(folder)
    fact, cities, conditions = [spark.read.parquet(f"{where}/{t}.parquet") for t in ("fact_weather_readings", "dim_city", "dim_weather_condition")]
    joined = enriched_readings(fact, cities, conditions)
    got = sorted((r["city_id"], r["alert_type"], r["start_time"], r["end_time"], r["readings"], r["peak_value"])
                 for r in alert_periods(readings_of_known_conditions(fact, conditions), cities, hours).collect())
    want = brute_force_periods(joined.select("city_id", "reading_time", "updated_at", "reading_id", "temperature", "wind_speed", "visibility").toPandas())
    assert got == want and len(got) > 0
