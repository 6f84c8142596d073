"""Operations view: feed, latest snapshot, status, chart data and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import latest as latest_ops
from meteoflow.operators import operations as ops
from meteoflow.operators import zones
from meteoflow.operators.star import FEED_COLUMNS, newest_first
from meteoflow.plans.common import feed, log
from meteoflow.plans.reports import as_report_rows
from meteoflow.sources.tables import materialize


def operations_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Joined readings with location and condition labels, newest first."""
    return newest_first(feed(spark, folder))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Newest known value of every feed column per city name."""
    return latest_ops.latest_snapshot(feed(spark, folder, keep_city_id=True)).orderBy("city_name")


def _snapshot(spark, folder):
    return latest_ops.latest_snapshot(feed(spark, folder, keep_city_id=True))


def city_status(spark: SparkSession, folder: str) -> DataFrame:
    """Red or green per city from its latest temperature and wind."""
    return ops.city_status(_snapshot(spark, folder)).orderBy("city_name")


def current_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """One display row of current conditions per city."""
    return ops.current_conditions(_snapshot(spark, folder)).orderBy("city_name")


def temperature_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Latest temperature per city against the heat threshold."""
    return ops.temperature_comparison(_snapshot(spark, folder)).orderBy("city_name")


def humidity_wind(spark: SparkSession, folder: str) -> DataFrame:
    """Latest humidity and wind speed per city."""
    return ops.humidity_wind(_snapshot(spark, folder)).orderBy("city_name")


def operational_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Road-operations alerts: one row per city and fired rule."""
    return ops.operational_alerts(_snapshot(spark, folder)).orderBy("city_name", "rule_order")


def alert_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether any city currently has an alert."""
    return ops.alert_status(ops.operational_alerts(_snapshot(spark, folder)))


def alert_zones(spark: SparkSession, folder: str, radius_km: float = 250.0) -> DataFrame:
    """Current alerts with the zone of neighbouring cities that share them, so that dispatchers can route around a region."""
    snapshot = materialize(_snapshot(spark, folder))
    return zones.alert_zones(ops.operational_alerts(snapshot), snapshot, radius_km).orderBy("city_name", "rule_order")


def temperature_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each city's latest temperature as a share of the total."""
    return ops.temperature_share(materialize(_snapshot(spark, folder))).orderBy("city_name")


def temperature_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored temperature over time, once the feed has more than three rows."""
    return ops.temperature_trend_ordered(feed(spark, folder))


def stale_latest_values(spark: SparkSession, folder: str) -> DataFrame:
    """Measures whose current value comes from an older reading than the newest."""
    return latest_ops.stale_latest_values(feed(spark, folder, keep_city_id=True))


def readings_table(spark: SparkSession, folder: str) -> DataFrame:
    """The operations view's readings table under display names, newest first."""
    return ops.readings_table(newest_first(feed(spark, folder)))


def dashboard_sections(spark: SparkSession, folder: str, ordered: bool = True) -> dict[str, DataFrame]:
    """Every part of the operations view, sharing one feed and one snapshot.

    The snapshot (one row per city) is computed once and materialized in the
    checkpoint folder; the eight sections built on it read that instead of
    aggregating the history again. Only the feed, the trend and the readings
    table scan the history itself; with `ordered` false they are not sorted.
    """
    joined = feed(spark, folder, keep_city_id=True)
    if joined.limit(1).count() == 0:
        log.warning("no weather readings in %s; the operations view is empty", folder)
    snapshot = materialize(latest_ops.latest_snapshot(joined))
    alerts = ops.operational_alerts(snapshot)
    plain_feed = joined.select(*FEED_COLUMNS)
    newest = newest_first(plain_feed) if ordered else plain_feed
    trend = ops.temperature_trend_ordered if ordered else ops.temperature_trend
    return {
        "operations_feed": newest,
        "latest_snapshot": snapshot.orderBy("city_name"),
        "city_status": ops.city_status(snapshot).orderBy("city_name"),
        "current_conditions": ops.current_conditions(snapshot).orderBy("city_name"),
        "temperature_comparison": ops.temperature_comparison(snapshot).orderBy("city_name"),
        "humidity_wind": ops.humidity_wind(snapshot).orderBy("city_name"),
        "temperature_share": ops.temperature_share(snapshot).orderBy("city_name"),
        "temperature_trend": trend(plain_feed),
        "operational_alerts": alerts.orderBy("city_name", "rule_order"),
        "alert_status": ops.alert_status(alerts),
        "readings_table": ops.readings_table(newest),
    }


def operations_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The operations view entry point: every part as (section, row) lines, in no order."""
    return as_report_rows(dashboard_sections(spark, folder, ordered=False))
