"""Physical-plan properties that matter at scale."""

import pytest
from folders import data_folder

from meteoflow.plans import dashboard, feeder, loading, quality, reports

JOBS = [
    reports.temperature_summary, reports.extreme_events, reports.coverage, dashboard.latest_snapshot,
    dashboard.operational_alerts, dashboard.temperature_trend, loading.extract_readings, loading.append_readings,
    loading.upsert_dim_city, quality.raw_repeats, quality.late_raw_readings, feeder.upsert_current_state,
    feeder.geocode_locations, reports.facts_without_dimensions,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_and_no_cartesian_product(spark, job):
    plan = plan_text(job(spark, data_folder("sf0.001")))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, operator


def test_raw_json_is_parsed_once_per_query(spark):
    folder = data_folder("sf0.001")
    for job in (loading.extract_readings, quality.raw_repeats):
        assert plan_text(job(spark, folder)).count("from_json(") == 1, job.__name__
    # These jobs return what they wrote, so the plan of the write itself is looked at.
    for step, table in ((loading.ops.append_readings, "fact_weather_readings"), (loading.ops.upsert_dim_city, "dim_city")):
        stored, parsed = loading.read_table(spark, folder, table), loading.parsed_raw(spark, folder)
        result = step(parsed, stored) if table == "fact_weather_readings" else step(stored, parsed)
        assert plan_text(result).count("from_json(") == 1, step.__name__


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(reports.temperature_summary(spark, data_folder("sf0.001")))
    fact_scan = [line for line in plan.splitlines() if "fact_weather_readings" in line and "ReadSchema" in line][0]
    read = fact_scan.split("ReadSchema: ")[1]
    assert "temperature" in read and "wind_speed" not in read and "visibility" not in read


def test_threshold_filters_reach_the_scan(spark):
    plan = plan_text(reports.high_wind_events(spark, data_folder("sf0.001")))
    fact_scan = [line for line in plan.splitlines() if "fact_weather_readings" in line and "PushedFilters" in line][0]
    assert "GreaterThan(wind_speed,10.0)" in fact_scan


def test_no_window_over_the_whole_table(spark):
    for job in (dashboard.temperature_share, dashboard.latest_snapshot, reports.latest_readings):
        plan = plan_text(job(spark, data_folder("sf0.001")))
        assert "SinglePartition" not in plan or "Window" not in plan, job.__name__


@pytest.mark.parametrize("job", [reports.temperature_summary_by_city_id, reports.daily_city_summary, reports.hourly_temperature_profile],
                         ids=lambda j: j.__name__)
def test_readings_are_aggregated_before_they_meet_a_large_city_dimension(spark, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(job(spark, data_folder("sf0.001"))).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    scan = next(i for i, line in enumerate(plan) if "fact_weather_readings" in line)
    above = [line for line in reversed(plan[:scan]) if "Aggregate" in line or "Exchange hashpartitioning" in line]
    assert "partial_" in above[0] and "Exchange" in above[1]
