"""Newest known value per city name.

For every column separately, the value is taken from the newest reading
that has it, ordered by (reading_time, updated_at, city_id) descending with
NULLs last. One output row can therefore combine values of different
readings, such as an old visibility beside a new temperature.

Each column is one ``max`` over a struct of the ordering keys and the value,
restricted to rows where the value is present. Struct ordering puts NULL
keys lowest, which is "NULLs last" for a descending order. The aggregate is
computed partially before the shuffle, so a city holding a large share of
the rows sends one row per partition, not all its readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = ("reading_time", "updated_at", "city_id")


def newest_value(col: str, order=ORDER) -> Column:
    """The newest non-null value of `col` by the given order, as an aggregate."""
    keyed = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)], F.col(col).alias("v"))
    return F.max(F.when(F.col(col).isNotNull(), keyed))["v"].alias(col)


def newest_values(readings: DataFrame, columns: list[str], key: str = "city_name", order=ORDER) -> DataFrame:
    """One row per non-null `key` with the newest non-null value of each column."""
    return (
        readings.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*[newest_value(c, order) for c in columns])
    )


SNAPSHOT_COLUMNS = [
    "reading_time", "updated_at", "country", "latitude", "longitude", "condition_main",
    "condition_desc", "icon", "temperature", "feels_like", "humidity", "pressure",
    "wind_speed", "wind_deg", "wind_gust", "visibility", "cloud_coverage",
]


def latest_snapshot(feed_with_city_id: DataFrame) -> DataFrame:
    """Current state per city name: the newest known value of every feed column."""
    return newest_values(feed_with_city_id, SNAPSHOT_COLUMNS)


LATEST_REPORT_COLUMNS = ["temperature", "feels_like", "humidity", "weather_desc", "wind_speed", "reading_time"]


def latest_readings(enriched: DataFrame) -> DataFrame:
    """The batch report's latest values of key measures per city name."""
    return newest_values(enriched, LATEST_REPORT_COLUMNS)


STALE_MEASURES = [
    "temperature", "feels_like", "humidity", "pressure", "wind_speed",
    "wind_deg", "wind_gust", "visibility", "cloud_coverage",
]


def stale_latest_values(feed_with_city_id: DataFrame) -> DataFrame:
    """Measures whose current value comes from an older reading.

    Per name the newest row (by the snapshot order) is compared with the
    newest row carrying each measure; where the newest row lacks a measure
    that an older row has, the two reading times are reported.
    """
    order_key = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(ORDER)])
    aggs = [F.max(order_key).alias("_top")]
    for m in STALE_MEASURES:
        aggs.append(F.max(F.when(F.col(m).isNotNull(), order_key)).alias(f"_has_{m}"))
    per_name = feed_with_city_id.filter(F.col("city_name").isNotNull()).groupBy("city_name").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"_has_{m}").alias("_with"),
            )
            for m in STALE_MEASURES
        ]
    )
    exploded = per_name.select("city_name", "_top", F.inline(rows))
    return exploded.filter(F.col("_with").isNotNull() & (F.col("_with") != F.col("_top"))).select(
        "city_name",
        "measure",
        F.col("_top._k0").alias("latest_time"),
        F.col("_with._k0").alias("value_time"),
    )
