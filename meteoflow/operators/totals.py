"""Daily totals per city, from which the batch report's statistics follow.

Totals of readings can be added up, whatever loads the readings came in.
They keep the condition apart, so that readings whose city or condition is not known
yet join the totals as soon as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StructField, StructType

from meteoflow.functions.numbers import round_half_even
from meteoflow.functions.rules import HISTORY_RULES
from meteoflow.operators.star import bounded_broadcast

MEASURES = ("temperature", "wind_speed", "wind_gust", "humidity", "pressure", "visibility")
_WHOLE = ("humidity", "pressure", "visibility")
_COUNTS = ["readings", *[f"{m}_count" for m in MEASURES], *[rule.alert_type for rule in HISTORY_RULES]]
_SUMS = [f"{m}_sum" for m in MEASURES] + ["temperature_squares"]
_EXTREMES = {"temperature_low": F.min, "temperature_high": F.max, "wind_speed_high": F.max}
COLUMNS = (["city_id", "day", "readings"] + [f"{m}_{kind}" for m in MEASURES for kind in ("count", "sum")]
           + ["temperature_squares", *_EXTREMES] + [rule.alert_type for rule in HISTORY_RULES])


def _type(name: str):
    whole = name in _COUNTS or name.removesuffix("_sum") in _WHOLE
    return LongType() if whole else DoubleType()


PARTS = StructType([StructField("city_id", LongType()), StructField("condition_id", IntegerType()), StructField("day", DateType()),
                    *[StructField(name, _type(name)) for name in COLUMNS[2:]]])


def daily_parts(fact: DataFrame) -> DataFrame:
    """Totals of facts per city, condition and UTC day of observation."""
    sums = []
    for m in MEASURES:
        sums += [F.count(m).alias(f"{m}_count"), F.sum(m).alias(f"{m}_sum")]
    t = F.col("temperature")
    return fact.groupBy("city_id", "condition_id", F.to_date("reading_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), *sums, F.sum(t * t).alias("temperature_squares"), F.min(t).alias("temperature_low"),
        F.max(t).alias("temperature_high"), F.max("wind_speed").alias("wind_speed_high"),
        *[F.count_if(rule.fires(F.col(rule.measure))).alias(rule.alert_type) for rule in HISTORY_RULES]).select(*PARTS.names)


def _added(parts: DataFrame, *key: str) -> DataFrame:
    def added(name: str) -> Column:
        how = _EXTREMES.get(name, F.sum)
        return how(name).alias(name)

    return parts.groupBy(*key).agg(*[added(name) for name in COLUMNS[2:]])


def daily_totals(parts: DataFrame, cities: DataFrame, conditions: DataFrame) -> DataFrame:
    """Totals per city and day of the readings whose city and condition are known; sums to 6 decimals."""
    known = parts.join(cities.select("city_id"), "city_id", "left_semi").join(
        bounded_broadcast(conditions.select("condition_id")), "condition_id", "left_semi")
    exact = [F.round(c, 6).alias(c) if c in _SUMS and _type(c) == DoubleType() else F.col(c) for c in COLUMNS]
    return _added(known, "city_id", "day").select(*exact)


def _mean(measure: str, digits: int) -> Column:
    total = F.col(f"{measure}_sum").cast("decimal(30,6)")
    return F.bround(F.try_divide(total, F.col(f"{measure}_count").cast("decimal(18,0)")), digits).cast("double")


def statistics_by_name(totals: DataFrame, cities: DataFrame) -> DataFrame:
    """The batch report's temperature, wind, atmosphere and extreme counts per city name, from daily totals alone."""
    named = totals.join(cities.select("city_id", "city_name"), "city_id").where("city_name is not null")
    n, total = F.col("temperature_count"), F.col("temperature_sum")
    spread = F.greatest(F.lit(0.0), F.col("temperature_squares") - total * total / n)
    return _added(named, "city_name").select(
        "city_name", n.alias("readings"), _mean("temperature", 2).alias("avg_temp"),
        round_half_even(F.col("temperature_low"), 2).alias("min_temp"), round_half_even(F.col("temperature_high"), 2).alias("max_temp"),
        round_half_even(F.when(n > 1, F.sqrt(spread / (n - 1))), 2).alias("std_dev"),
        _mean("wind_speed", 2).alias("avg_wind"), round_half_even(F.col("wind_speed_high"), 2).alias("max_wind"),
        _mean("wind_gust", 2).alias("avg_gust"), _mean("humidity", 1).alias("avg_humidity"),
        _mean("pressure", 1).alias("avg_pressure"), _mean("visibility", 1).alias("avg_visibility"),
        *[rule.alert_type for rule in HISTORY_RULES])
