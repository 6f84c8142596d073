"""Operations view over the latest snapshot per city.

Everything here reads the snapshot (one row per city name), so its size is
bounded by the number of monitored places, not by the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.labels import one_decimal, title_case
from meteoflow.functions.rules import HIGH_TEMPERATURE, RULES, STATUS_RULES, alert_message
from meteoflow.functions.times import utc_minute_label


def _status():
    red = F.lit(False)
    for rule in STATUS_RULES:
        red = red | rule.fires(F.col(rule.measure))
    return F.when(red, F.lit("red")).otherwise(F.lit("green"))


def city_status(snapshot: DataFrame) -> DataFrame:
    """Red when the latest temperature or wind crosses its threshold, else green."""
    return snapshot.select("city_name", _status().alias("status"))


def _celsius(col):
    return F.when(col.isNotNull(), F.concat(one_decimal(col), F.lit("°C")))


def current_conditions(snapshot: DataFrame) -> DataFrame:
    """One display row per city: status, labels to one decimal, title-cased description, UTC time."""
    visibility_km = F.col("visibility") / F.lit(1000.0)
    return snapshot.select(
        _status().alias("status"),
        "city_name",
        "country",
        _celsius(F.col("temperature")).alias("temperature_label"),
        _celsius(F.col("feels_like")).alias("feels_like_label"),
        title_case(F.col("condition_desc")).alias("description"),
        "humidity",
        "wind_speed",
        F.when(visibility_km.isNotNull(), F.concat(one_decimal(visibility_km), F.lit(" km"))).alias("visibility_label"),
        "cloud_coverage",
        utc_minute_label(F.col("reading_time")).alias("time_label"),
    )


def temperature_comparison(snapshot: DataFrame, threshold: float = HIGH_TEMPERATURE) -> DataFrame:
    """Latest temperature per city with its label and the heat threshold, as chart data."""
    return snapshot.select(
        "city_name",
        "temperature",
        _celsius(F.col("temperature")).alias("label"),
        F.lit(float(threshold)).alias("threshold"),
    )


def humidity_wind(snapshot: DataFrame) -> DataFrame:
    """Latest humidity and wind speed per city, as dual-axis chart data."""
    return snapshot.select("city_name", "humidity", "wind_speed")


def operational_alerts(snapshot: DataFrame, rules=RULES) -> DataFrame:
    """One row per city and fired rule, evaluated in a single pass."""
    city = F.col("city_name")
    candidates = F.array(
        *[
            F.struct(
                F.lit(rule.order).alias("rule_order"),
                F.lit(rule.alert_type).alias("alert_type"),
                F.col(rule.measure).cast("double").alias("value"),
                F.lit(float(rule.threshold)).alias("threshold"),
                alert_message(rule, city, F.col(rule.measure)).alias("message"),
                rule.fires(F.col(rule.measure)).alias("_fired"),
            )
            for rule in rules
        ]
    )
    return snapshot.select("city_name", F.inline(F.filter(candidates, lambda c: c["_fired"]))).drop("_fired")


def alert_status(alerts: DataFrame) -> DataFrame:
    """The number of current alerts and whether there are none."""
    return alerts.agg(F.count(F.lit(1)).alias("alert_count")).select(
        "alert_count", (F.col("alert_count") == 0).alias("all_clear")
    )


def temperature_share(snapshot: DataFrame) -> DataFrame:
    """Each city's latest temperature as a percentage of the total.

    The total is a scalar subquery over the same snapshot: one value sent to
    every task, so no window over all cities runs in a single task and
    nothing is collected to the driver. A zero total gives NULL shares.
    """
    shown = snapshot.filter(F.col("temperature").isNotNull() & (F.col("temperature") >= 0)).select(
        "city_name", "temperature", "condition_desc"
    )
    total = shown.agg(F.sum("temperature")).scalar()
    share = F.try_divide(F.lit(100.0) * F.col("temperature"), F.nullif(total, F.lit(0.0)))
    return shown.select("city_name", "temperature", "condition_desc", share.alias("share_pct"))


def temperature_trend(feed: DataFrame, min_rows: int = 4) -> DataFrame:
    """Every (city, time, temperature) once the feed has at least `min_rows` rows.

    The gate is a scalar subquery counting at most `min_rows` feed rows.
    """
    seen = feed.limit(min_rows).agg(F.count(F.lit(1))).scalar()
    return feed.select("city_name", "reading_time", "temperature").filter(seen >= F.lit(min_rows))


def temperature_trend_ordered(feed: DataFrame, min_rows: int = 4) -> DataFrame:
    """The temperature trend ordered by city and time."""
    return temperature_trend(feed, min_rows).orderBy("city_name", "reading_time")


READINGS_TABLE_NAMES = {
    "reading_time": "Time",
    "city_name": "City",
    "temperature": "Temp (°C)",
    "feels_like": "Feels Like",
    "humidity": "Humidity %",
    "pressure": "Pressure hPa",
    "wind_speed": "Wind m/s",
    "visibility": "Visibility m",
    "cloud_coverage": "Cloud %",
    "condition_desc": "Condition",
}


def readings_table(feed: DataFrame) -> DataFrame:
    """The readings table of the operations view under display names."""
    return feed.select(*READINGS_TABLE_NAMES).withColumnsRenamed(READINGS_TABLE_NAMES)
