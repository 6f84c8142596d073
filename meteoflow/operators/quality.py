"""Data-quality reports on raw documents and stored tables.

Each report isolates one kind of dirt the loaders have to handle: repeated
keys, late documents, shared names, renames and conflicting labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.times import micros_since_epoch
from meteoflow.operators.parse import extract_conditions, valid_documents


def duplicate_facts(fact: DataFrame) -> DataFrame:
    """Stored (city_id, updated_at) keys held by more than one fact row."""
    return (
        fact.filter(F.col("city_id").isNotNull() & F.col("updated_at").isNotNull())
        .groupBy("city_id", "updated_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def raw_repeats(parsed: DataFrame) -> DataFrame:
    """Reading keys arriving in several raw rows, with record and document counts.

    One aggregate over one parse: the two distinct counts are planned by
    Spark as a single expanded aggregation, combined partially per key, so
    a key with very many rows never gathers them in one place.
    """
    rows = valid_documents(parsed).filter(F.col("city_id").isNotNull() & F.col("updated_at").isNotNull())
    return (
        rows.groupBy("city_id", "updated_at")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_distinct("_airbyte_ab_id").alias("records"),
            F.count_distinct(F.sha2("_airbyte_data", 256)).alias("documents"),
        )
        .filter(F.col("raw_rows") > 1)
    )


def late_raw_readings(parsed: DataFrame, fact: DataFrame) -> DataFrame:
    """Raw readings older than the newest stored reading of their city."""
    rows = valid_documents(parsed).filter(F.col("city_id").isNotNull() & F.col("updated_at").isNotNull())
    latest = (
        fact.filter(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(F.max("updated_at").alias("stored_latest"))
        .filter(F.col("stored_latest").isNotNull())
    )
    late = rows.join(latest, "city_id").filter(F.col("updated_at") < F.col("stored_latest"))
    stored = (
        fact.filter(F.col("city_id").isNotNull() & F.col("updated_at").isNotNull())
        .select("city_id", "updated_at").distinct().withColumn("_stored", F.lit(True))
    )
    return late.join(stored, ["city_id", "updated_at"], "left").select(
        "_airbyte_ab_id",
        "_airbyte_emitted_at",
        "city_id",
        "updated_at",
        "stored_latest",
        F.coalesce(F.col("_stored"), F.lit(False)).alias("already_stored"),
    )


def shared_city_names(cities: DataFrame) -> DataFrame:
    """Names held by several city ids, with the ids in ascending order.

    The id list is only built for names already known to be shared, and its
    length is the number of ids carrying that one name.
    """
    named = cities.filter(F.col("city_name").isNotNull())
    return (
        named.groupBy("city_name")
        .agg(F.count(F.lit(1)).alias("city_count"), F.array_sort(F.collect_list("city_id")).alias("city_ids"))
        .filter(F.col("city_count") > 1)
    )


def city_renames(cities: DataFrame, parsed: DataFrame) -> DataFrame:
    """Stored cities whose name the next load would replace."""
    winners = (
        valid_documents(parsed)
        .filter(F.col("city_id").isNotNull())
        .groupBy("city_id")
        .agg(F.max_by(F.struct("city_name", "updated_at"), F.struct("updated_at", "_airbyte_ab_id")).alias("_w"))
    )
    return (
        cities.select("city_id", F.col("city_name").alias("stored_name"))
        .join(winners, "city_id")
        .filter(~F.col("stored_name").eqNullSafe(F.col("_w.city_name")))
        .select("city_id", "stored_name", F.col("_w.city_name").alias("new_name"), F.col("_w.updated_at").alias("new_updated_at"))
    )


def condition_label_conflicts(parsed: DataFrame) -> DataFrame:
    """Condition ids sent with more than one (main, description, icon) set."""
    variants = extract_conditions(parsed).select("condition_id", "main", "description", "icon").distinct()
    return (
        variants.filter(F.col("condition_id").isNotNull())
        .groupBy("condition_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.array_distinct(F.collect_list("icon"))).alias("icons"),
        )
        .filter(F.col("variants") > 1)
    )


def poll_gaps(fact: DataFrame, max_hours: float = 3.0) -> DataFrame:
    """Intervals between consecutive stored poll times of a city longer than `max_hours`.

    Poll times are bucketed into windows `max_hours` wide. Two consecutive
    polls in one bucket are less than `max_hours` apart, so every longer
    gap runs from the last poll of one non-empty bucket to the first poll of
    the next. Only (city, bucket) minima and maxima are shuffled, and the
    per-city ordering runs over one row per bucket, so a city holding most
    of the readings never puts them all in one task.
    """
    width = int(max_hours * 3600 * 1_000_000)
    micros = micros_since_epoch(F.col("updated_at"))
    polls = fact.filter(F.col("city_id").isNotNull() & F.col("updated_at").isNotNull()).select(
        "city_id", "updated_at", F.floor(micros / F.lit(width)).alias("_bucket")
    )
    buckets = polls.groupBy("city_id", "_bucket").agg(
        F.min("updated_at").alias("_first"), F.max("updated_at").alias("_last")
    )
    previous = F.lag("_last").over(Window.partitionBy("city_id").orderBy("_bucket"))
    paired = buckets.select("city_id", previous.alias("gap_start"), F.col("_first").alias("gap_end"))
    hours = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end")) / F.lit(3.6e9)
    return (
        paired.filter(F.col("gap_start").isNotNull())
        .select("city_id", "gap_start", "gap_end", hours.alias("gap_hours"))
        .filter(F.col("gap_hours") > F.lit(float(max_hours)))
    )


def city_freshness(fact: DataFrame, cities: DataFrame, max_age_hours: float = 3.0, as_of=None) -> DataFrame:
    """Per dimension city, the age of its newest stored poll and whether it is stale.

    `as_of` is a TIMESTAMP_NTZ column or literal; by default the newest poll
    time in the fact table, taken as a scalar subquery. A city with no
    stored poll has NULL times and counts as stale.
    """
    latest = (
        fact.filter(F.col("city_id").isNotNull() & F.col("updated_at").isNotNull())
        .groupBy("city_id")
        .agg(F.max("updated_at").alias("latest_poll"))
    )
    reference = as_of if as_of is not None else fact.agg(F.max("updated_at")).scalar()
    age = F.timestamp_diff("MICROSECOND", F.col("latest_poll"), reference) / F.lit(3.6e9)
    return cities.select("city_id", "city_name").join(latest, "city_id", "left").select(
        "city_id",
        "city_name",
        "latest_poll",
        age.alias("age_hours"),
        F.coalesce(age > F.lit(float(max_age_hours)), F.lit(True)).alias("stale"),
    )
