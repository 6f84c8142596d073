"""Each job with expected-result SQL gives the same rows as DuckDB on the same files."""

from pathlib import Path

import pytest
from folders import data_folder
from oracle import compare

from meteoflow.plans import dashboard, feeder, loading, quality, reports, upkeep

SQL = Path(reports.__file__).resolve().parent / "sql"
MODULES = (reports, dashboard, loading, quality, feeder, upkeep)

# Means rounded half to even may differ by one unit in the last place when
# the exact mean sits on a rounding midpoint and the SQL side divides in
# floating point; every such case seen in the data is an exact midpoint.
ROUNDED_MEANS = {
    "temperature_summary", "temperature_summary_by_city_id", "wind_summary", "atmosphere_summary", "daily_city_summary",
    "hourly_temperature_profile",
}


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


NAMES = sorted(p.stem for p in SQL.glob("*.sql"))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, name, folder):
    where = data_folder(folder)
    tol = 0.0100001 if name in ROUNDED_MEANS else 1e-9
    problems = compare(job(name)(spark, where), (SQL / f"{name}.sql").read_text(), where, tol)
    assert not problems, problems
