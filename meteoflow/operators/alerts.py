"""Operational alerts over time: per day, and what a load of new readings changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.rules import RULES
from meteoflow.operators.latest import newest_value
from meteoflow.operators.star import joined_readings

MEASURES = [rule.measure for rule in RULES]
#: Facts that tie in the snapshot's order are taken by their id.
_ORDER = ("reading_time", "updated_at", "city_id", "reading_id")


def alert_history_by_day(fact: DataFrame, cities: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per UTC day, the number of city names and how many had each alert on their latest values of that day."""
    readings = joined_readings(fact, cities, conditions).where("reading_time is not null and city_name is not null")
    daily = readings.groupBy(F.to_date("reading_time").alias("day"), "city_name").agg(*[newest_value(m, _ORDER) for m in MEASURES])
    return daily.groupBy("day").agg(
        F.count(F.lit(1)).alias("cities"), *[F.count_if(rule.fires(F.col(rule.measure))).alias(rule.alert_type) for rule in RULES])


def alert_changes(fact: DataFrame, cities: DataFrame, conditions: DataFrame) -> DataFrame:
    """Alerts that hold with all facts but not with those marked `told`, and the reverse.

    `fact` has the boolean column `told`. Both sides are computed in one pass
    and use the same dimensions, so that a renamed city changes nothing.
    """
    readings = joined_readings(fact, cities, conditions).where("city_name is not null")
    told = {m: F.when(F.col("told"), F.col(m)).alias(f"told_{m}") for m in MEASURES}
    latest = readings.select("*", *told.values()).groupBy("city_name").agg(
        *[newest_value(m, _ORDER) for m in MEASURES], *[newest_value(f"told_{m}", _ORDER) for m in MEASURES])

    def fires(rule, measure):
        return F.coalesce(rule.fires(F.col(measure)), F.lit(False))

    rules = F.array(*[F.struct(
        F.lit(rule.order).alias("rule_order"), F.lit(rule.alert_type).alias("alert_type"),
        F.when(fires(rule, rule.measure) & ~fires(rule, f"told_{rule.measure}"), "raised")
        .when(~fires(rule, rule.measure) & fires(rule, f"told_{rule.measure}"), "cleared").alias("change"),
        F.col(rule.measure).cast("double").alias("value"), F.lit(float(rule.threshold)).alias("threshold")) for rule in RULES])
    return latest.select("city_name", F.inline(rules)).where("change is not null")
