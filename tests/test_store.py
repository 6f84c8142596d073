"""The versioned table store and the command line."""

import os
import subprocess
import sys

import pytest
from folders import data_folder
from pyspark.sql import functions as F

from meteoflow.schemas import DIM_CITY
from meteoflow.sources.store import TableStore


def test_replace_creates_versions_and_reads_the_newest(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read("dim_city").count() == 0
    first = spark.createDataFrame([(1, "A", 1.0, 2.0, "AA", 0)], DIM_CITY)
    second = spark.createDataFrame([(1, "B", 1.0, 2.0, "AA", 0), (2, "C", None, None, None, None)], DIM_CITY)
    assert store.replace("dim_city", first) == 1
    assert store.replace("dim_city", second) == 2
    assert store.versions("dim_city") == [1, 2]
    assert sorted(r["city_name"] for r in store.read("dim_city").collect()) == ["B", "C"]


def cities(spark, *names):
    return spark.createDataFrame([(i, name, 1.0, 2.0, "AA", 0) for i, name in enumerate(names)], DIM_CITY)


def names(store):
    return sorted(r["city_name"] for r in store.read("dim_city").collect())


@pytest.mark.parametrize("stage", ["no files", "some files"])
def test_a_replacement_that_stops_is_invisible_and_can_run_again(spark, tmp_path, stage):
    store = TableStore(spark, str(tmp_path))
    store.replace("dim_city", cities(spark, "A"))
    folder = tmp_path / "dim_city" / "v=000002"
    folder.mkdir()
    if stage == "some files":
        cities(spark, "lost").write.mode("append").parquet(str(folder))
        (folder / "_SUCCESS").unlink()
    assert names(store) == ["A"]
    store.append("dim_city", cities(spark, "B"))
    assert names(store) == ["A", "B"]
    store.replace("dim_city", cities(spark, "C"))
    assert names(store) == ["C"] and store.versions("dim_city") == [1, 3]


def test_a_partitioned_table_is_one_scan_after_many_appends(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for day in range(1, 5):
        row = spark.range(1).selectExpr(f"'r{day}' reading_id", f"timestamp_ntz'2024-01-0{day} 10:00:00' updated_at")
        store.append("fact_weather_readings", spark.createDataFrame([], store.schemas["fact_weather_readings"]).unionByName(row, allowMissingColumns=True))
    facts = store.read("fact_weather_readings")
    assert facts.count() == 4 and facts.columns == store.schemas["fact_weather_readings"].names
    assert facts._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_appends_layer_over_a_read_only_base(spark, tmp_path):
    folder = data_folder("sf0.001")
    store = TableStore(spark, str(tmp_path), base=folder)
    base_rows = spark.read.parquet(f"{folder}/dim_city.parquet").count()
    assert store.read("dim_city").count() == base_rows
    store.append("dim_city", spark.createDataFrame([(99, "New", 1.0, 2.0, "AA", 0)], DIM_CITY))
    assert store.read("dim_city").count() == base_rows + 1
    assert store.read_appended("dim_city").count() == 1
    store.replace("dim_city", store.read("dim_city").filter(F.col("city_id") == 99))
    assert store.read("dim_city").count() == 1
    assert spark.read.parquet(f"{folder}/dim_city.parquet").count() == base_rows


def test_command_line_lists_and_runs_jobs(tmp_path):
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    listed = subprocess.run([sys.executable, "-m", "meteoflow", "list"], capture_output=True, text=True, env=env, timeout=300)
    assert "temperature_summary" in listed.stdout and "poll_gaps" in listed.stdout
    out = str(tmp_path / "coverage")
    ran = subprocess.run(
        [sys.executable, "-m", "meteoflow", "run", "coverage", data_folder("sf0.001"), "--output", out],
        capture_output=True, text=True, env=env, timeout=600,
    )
    assert ran.returncode == 0, ran.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))
