"""Per-city statistics and threshold reports over the joined history.

Per-city results group by the stored city name, as the report prints it:
cities sharing a name merge and NULL names are left out. Pass
``key="city_id"`` where same-named cities must stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.numbers import exact_mean, round_half_even
from meteoflow.functions.rules import HISTORY_RULES
from meteoflow.functions.times import micros_since_epoch
from meteoflow.operators.star import city_names


def city_overview(cities: DataFrame) -> DataFrame:
    """Every dimension city with country and coordinates."""
    return cities.select("city_name", "country", "latitude", "longitude")


def _named(readings: DataFrame, key: str) -> DataFrame:
    return readings.filter(F.col(key).isNotNull())


def _temperature_stats():
    t = F.col("temperature")
    return [
        F.count(t).alias("readings"),
        exact_mean(t, 2).alias("avg_temp"),
        round_half_even(F.min(t), 2).alias("min_temp"),
        round_half_even(F.max(t), 2).alias("max_temp"),
        round_half_even(F.stddev_samp(t), 2).alias("std_dev"),
    ]


def temperature_summary(enriched: DataFrame) -> DataFrame:
    """Count, exact mean, min, max and sample deviation of temperature per name."""
    return _named(enriched, "city_name").groupBy("city_name").agg(*_temperature_stats())


def per_city_statistics(enriched: DataFrame, latest_columns: list[str]) -> DataFrame:
    """Temperature, wind and atmosphere statistics and the newest values per name, in one pass."""
    from meteoflow.operators.latest import newest_value

    stats = _temperature_stats() + [
        exact_mean(F.col("wind_speed"), 2).alias("avg_wind"),
        round_half_even(F.max("wind_speed"), 2).alias("max_wind"),
        exact_mean(F.col("wind_gust"), 2).alias("avg_gust"),
        exact_mean(F.col("humidity"), 1).alias("avg_humidity"),
        exact_mean(F.col("pressure"), 1).alias("avg_pressure"),
        exact_mean(F.col("visibility"), 1).alias("avg_visibility"),
        F.count(F.lit(1)).alias("_rows"),
    ]
    latest = [newest_value(c).alias(f"latest_{c}") for c in latest_columns]
    return _named(enriched, "city_name").groupBy("city_name").agg(*stats, *latest)


def _by_city_id(readings: DataFrame, cities: DataFrame, *grain) -> DataFrame:
    """Temperature statistics per city id and grain, with the city's name.

    Readings are aggregated before they meet the city dimension, so a city
    with a large share of them sends one row per task, also where the
    dimension is too large to broadcast. A city id with several dimension
    rows counts each reading as often as a join of the readings would.
    """
    t = F.col("temperature")
    stats = readings.filter(F.col("city_id").isNotNull()).groupBy("city_id", *grain).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(t).alias("_values"),
        exact_mean(t, 2).alias("avg_temp"),
        round_half_even(F.min(t), 2).alias("min_temp"),
        round_half_even(F.max(t), 2).alias("max_temp"),
        F.stddev_samp(t).alias("_sample"),
        F.stddev_pop(t).alias("_population"),
    )
    values = F.col("_values") * F.col("_copies")
    repeated = F.when(values > 1, F.col("_population") * F.sqrt(values / (values - 1)))
    return stats.join(city_names(cities), "city_id").select(
        "*",
        values.alias("readings"),
        (F.col("_rows") * F.col("_copies")).alias("rows"),
        round_half_even(F.when(F.col("_copies") == 1, F.col("_sample")).otherwise(repeated), 2).alias("std_dev"),
    )


def temperature_summary_by_city_id(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """The temperature statistics per city id, so same-named cities stay apart."""
    return _by_city_id(readings, cities).select(
        "city_id", "city_name", "readings", "avg_temp", "min_temp", "max_temp", "std_dev"
    )


def daily_city_summary(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city id and UTC day of observation: readings and temperature range and mean.

    A day-grain rollup lets trend reports read one row per city and day
    instead of the whole history.
    """
    dated = readings.filter(F.col("reading_time").isNotNull())
    return _by_city_id(dated, cities, F.to_date("reading_time").alias("day")).select(
        "city_id", "city_name", "day", F.col("rows").alias("readings"), "min_temp", "max_temp", "avg_temp"
    )


def hourly_temperature_profile(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Per city id and UTC hour of day: readings, exact mean and sample deviation of temperature.

    The hour is read from the naive UTC observation time, so the profile does
    not depend on the session time zone.
    """
    dated = readings.filter(F.col("reading_time").isNotNull())
    return _by_city_id(dated, cities, F.hour("reading_time").alias("hour_utc")).select(
        "city_id", "city_name", "hour_utc", "readings", "avg_temp", "std_dev"
    )


def condition_breakdown(enriched: DataFrame) -> DataFrame:
    """Rows per (city name, weather description), both non-null."""
    return (
        enriched.filter(F.col("city_name").isNotNull() & F.col("weather_desc").isNotNull())
        .groupBy("city_name", "weather_desc")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def condition_breakdown_ordered(enriched: DataFrame) -> DataFrame:
    """The condition breakdown by city, most frequent description first."""
    return condition_breakdown(enriched).orderBy("city_name", F.desc("count"), "weather_desc")


def wind_summary(enriched: DataFrame) -> DataFrame:
    """Mean and maximum wind speed and mean gust per city name."""
    return _named(enriched, "city_name").groupBy("city_name").agg(
        exact_mean(F.col("wind_speed"), 2).alias("avg_wind"),
        round_half_even(F.max("wind_speed"), 2).alias("max_wind"),
        exact_mean(F.col("wind_gust"), 2).alias("avg_gust"),
    )


def atmosphere_summary(enriched: DataFrame) -> DataFrame:
    """Mean humidity, pressure and visibility per city name, to one decimal."""
    return _named(enriched, "city_name").groupBy("city_name").agg(
        exact_mean(F.col("humidity"), 1).alias("avg_humidity"),
        exact_mean(F.col("pressure"), 1).alias("avg_pressure"),
        exact_mean(F.col("visibility"), 1).alias("avg_visibility"),
    )


def _rule_count(rule):
    return F.count_if(rule.fires(F.col(rule.measure))).alias(rule.alert_type)


def extreme_counts(enriched: DataFrame) -> DataFrame:
    """Readings over each history threshold, in one pass over all readings."""
    return enriched.agg(*[_rule_count(r) for r in HISTORY_RULES])


def city_extreme_counts(enriched: DataFrame) -> DataFrame:
    """Readings and threshold crossings per city name."""
    return _named(enriched, "city_name").groupBy("city_name").agg(
        F.count(F.lit(1)).alias("readings"), *[_rule_count(r) for r in HISTORY_RULES]
    )


def _events(enriched: DataFrame, rule) -> DataFrame:
    return enriched.filter(rule.fires(F.col(rule.measure))).select("city_name", rule.measure, "reading_time")


def high_temperature_events(enriched: DataFrame) -> DataFrame:
    """Every reading hotter than the heat threshold."""
    return _events(enriched, HISTORY_RULES[0])


def high_wind_events(enriched: DataFrame) -> DataFrame:
    """Every reading windier than the wind threshold."""
    return _events(enriched, HISTORY_RULES[1])


def low_visibility_events(enriched: DataFrame) -> DataFrame:
    """Every reading with visibility under the threshold."""
    return _events(enriched, HISTORY_RULES[2])


def extreme_events(enriched: DataFrame) -> DataFrame:
    """One row per reading and fired history rule, in a single pass."""
    candidates = F.array(
        *[
            F.struct(
                F.lit(r.alert_type).alias("alert_type"),
                F.col(r.measure).cast("double").alias("value"),
                r.fires(F.col(r.measure)).alias("_fired"),
            )
            for r in HISTORY_RULES
        ]
    )
    fired = F.filter(candidates, lambda c: c["_fired"])
    return (
        enriched.select("reading_id", "city_name", "reading_time", F.inline(fired))
        .drop("_fired")
    )


def coverage(enriched: DataFrame, cities: DataFrame) -> DataFrame:
    """Joined readings and dimension cities, as one row.

    Two one-row counts are stacked and folded, so no join is needed.
    """
    readings = enriched.agg(F.count(F.lit(1)).alias("readings")).select(
        "readings", F.lit(0).cast("bigint").alias("cities")
    )
    city_count = cities.agg(F.count(F.lit(1)).alias("cities")).select(
        F.lit(0).cast("bigint").alias("readings"), "cities"
    )
    return readings.unionByName(city_count).agg(
        F.sum("readings").cast("bigint").alias("readings"), F.sum("cities").cast("bigint").alias("cities")
    )


def alert_periods(readings: DataFrame, cities: DataFrame, bucket_hours: float = 24.0) -> DataFrame:
    """Maximal runs of consecutive readings of a city in which a history rule fires.

    Readings of a city are ordered by (reading_time, updated_at, reading_id).
    For each of the heat, wind and visibility rules, a period is a run of
    consecutive readings that all fire it: start and end reading times, the
    number of readings and the peak value (highest, or lowest visibility).

    Each city's history is cut into time buckets `bucket_hours` wide. Runs
    are first found inside each (city, rule, bucket), with a window bounded
    by one bucket; a run reaching a bucket's edge is then joined to the run
    at the start of the next non-empty bucket using one summary row per
    bucket; finally the pieces of each run are folded by an aggregate that
    combines partially. City names join the finished periods, so no step
    holds more than one bucket of one city.
    """
    width = int(bucket_hours * 3600 * 1_000_000)
    candidates = F.array(
        *[
            F.struct(
                F.lit(r.alert_type).alias("alert_type"),
                F.lit(r.above).alias("_above"),
                F.col(r.measure).cast("double").alias("value"),
                F.coalesce(r.fires(F.col(r.measure)), F.lit(False)).alias("fired"),
            )
            for r in HISTORY_RULES
        ]
    )
    rows = readings.filter(F.col("city_id").isNotNull() & F.col("reading_time").isNotNull()).select(
        "city_id", "reading_time", "updated_at", "reading_id",
        F.floor(micros_since_epoch(F.col("reading_time")) / F.lit(width)).alias("bucket"),
        F.inline(candidates),
    )
    in_bucket = Window.partitionBy("city_id", "alert_type", "bucket").orderBy(
        F.col("reading_time"), F.col("updated_at").asc_nulls_first(), F.col("reading_id")
    )
    position = F.row_number().over(in_bucket)
    # Along a run of fired rows, position minus the running count of fired
    # rows stays constant, so it names the run within the bucket.
    fired_so_far = F.sum(F.col("fired").cast("int")).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    ranked = rows.select(
        "*", position.alias("_pos"), fired_so_far.alias("_frank"),
        F.count(F.lit(1)).over(Window.partitionBy("city_id", "alert_type", "bucket")).alias("_size"),
    )
    pieces = (
        ranked.filter("fired")
        .groupBy("city_id", "alert_type", "bucket", (F.col("_pos") - F.col("_frank")).alias("_run"))
        .agg(
            F.min("reading_time").alias("start_time"),
            F.max("reading_time").alias("end_time"),
            F.count(F.lit(1)).alias("readings"),
            F.max("value").alias("_high"),
            F.min("value").alias("_low"),
            F.max("_above").alias("_above"),
            F.min("_pos").alias("_first_pos"),
            F.max("_pos").alias("_last_pos"),
            F.max("_size").alias("_size"),
        )
    )
    # One summary row per (city, rule, bucket): runs, and whether fired rows touch the edges.
    summary = pieces.groupBy("city_id", "alert_type", "bucket").agg(
        F.count(F.lit(1)).alias("_runs"),
        F.max(F.col("_first_pos") == 1).alias("_starts_fired"),
        F.max(F.col("_last_pos") == F.col("_size")).alias("_ends_fired"),
    )
    all_buckets = ranked.select("city_id", "alert_type", "bucket").distinct()
    per_bucket = all_buckets.join(summary, ["city_id", "alert_type", "bucket"], "left").fillna(
        {"_runs": 0, "_starts_fired": False, "_ends_fired": False}
    )
    along = Window.partitionBy("city_id", "alert_type").orderBy("bucket")
    continues = F.coalesce(F.lag("_ends_fired").over(along), F.lit(False)) & F.col("_starts_fired")
    per_bucket = per_bucket.select("*", continues.alias("_continues"))
    started = F.col("_runs") - F.col("_continues").cast("int")
    offsets = per_bucket.select(
        "city_id", "alert_type", "bucket", "_continues",
        F.coalesce(F.sum(started).over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    numbered = pieces.join(offsets, ["city_id", "alert_type", "bucket"]).select(
        "*",
        F.dense_rank().over(Window.partitionBy("city_id", "alert_type", "bucket").orderBy("_first_pos")).alias("_k"),
    )
    period = F.col("_offset") + F.col("_k") - F.col("_continues").cast("int")
    return (
        numbered.groupBy("city_id", "alert_type", period.alias("_period"))
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("readings").alias("readings"),
            F.when(F.max("_above"), F.max("_high")).otherwise(F.min("_low")).alias("peak_value"),
        )
        .join(city_names(cities), "city_id")
        .withColumn("readings", F.col("readings") * F.col("_copies"))
        .select("city_id", "city_name", "alert_type", "start_time", "end_time", "readings", "peak_value")
    )
