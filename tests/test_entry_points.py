"""The report and operations entry points give the same sections as the single jobs."""

import json

import pytest
from folders import data_folder
from oracle import rows

from meteoflow.plans import dashboard, reports

SINGLE = {**{n: getattr(reports, n) for n in reports.REPORT_SECTIONS}, "coverage": reports.coverage}
VIEW = [
    "latest_snapshot", "city_status", "current_conditions", "temperature_comparison", "humidity_wind",
    "temperature_share", "temperature_trend", "operational_alerts", "alert_status", "readings_table",
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_report_sections_equal_single_jobs(spark, folder):
    sections = reports.analysis_sections(spark, data_folder(folder))
    assert set(SINGLE) <= set(sections)
    for name, job in SINGLE.items():
        assert sections[name].columns == job(spark, data_folder(folder)).columns, name
        assert rows(sections[name].toPandas()) == rows(job(spark, data_folder(folder)).toPandas()), name


@pytest.mark.parametrize("folder", ["odd"])
def test_view_sections_equal_single_jobs(spark, folder):
    sections = dashboard.dashboard_sections(spark, data_folder(folder))
    for name in VIEW:
        single = getattr(dashboard, name)(spark, data_folder(folder))
        assert rows(sections[name].toPandas()) == rows(single.toPandas()), name


def test_stacked_report_rows_are_json(spark):
    stacked = reports.analysis_report(spark, data_folder("sf0.001"))
    sample = stacked.limit(50).collect()
    assert all(isinstance(json.loads(r["row"]), dict) for r in sample)
    names = {r["section"] for r in stacked.select("section").distinct().collect()}
    assert {"temperature_summary", "extreme_counts", "city_overview"} <= names
