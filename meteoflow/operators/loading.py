"""Raw documents into the star schema: dimension upserts and fact appends.

Dimensions are replaced whole per key (SCD type 1): for every key found in
the raw data, the row of its winning document replaces the stored one,
NULLs included, and other stored rows are kept. Facts are append-only and
keyed by (city_id, updated_at); a reload adds only keys not yet stored, so
running the same load twice adds nothing.

Winners are chosen with ``max_by`` aggregates, which combine partially
before the shuffle; a city holding a large share of the rows is reduced to
one row per partition first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.labels import uuid_from
from meteoflow.operators.parse import READING_OUTPUT, extract_readings, valid_documents
from meteoflow.schemas import DIM_CITY, DIM_CONDITION, FACT_COLUMNS, READING_COLUMNS

KEY = ["city_id", "updated_at"]
READING_VALUES = [name for name, _ in READING_COLUMNS]


def _winners(rows: DataFrame, key: str, values: list[str], order: list[str]) -> DataFrame:
    best = F.max_by(F.struct(*values), F.struct(*order)).alias("_w")
    return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(best).select(key, *[f"_w.{v}" for v in values if v != key])


def replace_rows(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Incoming rows replace stored rows with the same key, whole; others are kept.

    One full outer join on the key, so the incoming side is computed once.
    """
    values = [c for c in existing.columns if c != key]
    stored = existing.select(key, *[F.col(c).alias(f"_old_{c}") for c in values])
    fresh = incoming.select(key, *[F.col(c).alias(f"_new_{c}") for c in values], F.lit(True).alias("_fresh"))
    joined = stored.join(fresh, key, "full_outer")
    replaced = F.coalesce(F.col("_fresh"), F.lit(False))
    return joined.select(
        key, *[F.when(replaced, F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c) for c in values]
    )


def city_winners(parsed: DataFrame) -> DataFrame:
    """Per city id, the attributes of its newest document (then greatest record id)."""
    rows = valid_documents(parsed)
    return _winners(rows, "city_id", DIM_CITY.names, ["updated_at", "_airbyte_ab_id"])


def condition_winners(parsed: DataFrame) -> DataFrame:
    """Per condition id, the labels of its newest document (then greatest city id and record id)."""
    rows = valid_documents(parsed)
    return _winners(rows, "condition_id", DIM_CONDITION.names, ["updated_at", "city_id", "_airbyte_ab_id"])


def winners_with_source(parsed: DataFrame, key: str, values: list[str], order: list[str]) -> DataFrame:
    """Per key, the winning row plus the (updated_at, record id) of its document."""
    rows = valid_documents(parsed).filter(F.col(key).isNotNull())
    best = F.max_by(F.struct(*values, F.struct(*order).alias("_source")), F.struct(*order))
    return rows.groupBy(key).agg(best.alias("_w")).select(key, *[f"_w.{v}" for v in values if v != key], "_w._source")


def upsert_dim_city(existing: DataFrame, parsed: DataFrame) -> DataFrame:
    """The new city dimension: raw winners replace stored rows whole."""
    return replace_rows(existing.select(*DIM_CITY.names), city_winners(parsed), "city_id")


def upsert_dim_condition(existing: DataFrame, parsed: DataFrame) -> DataFrame:
    """The new condition dimension: raw winners replace stored rows whole."""
    return replace_rows(existing.select(*DIM_CONDITION.names), condition_winners(parsed), "condition_id")


def stored_keys(fact: DataFrame) -> DataFrame:
    """The non-null (city_id, updated_at) keys of stored facts."""
    return fact.select(*KEY).filter(F.col("city_id").isNotNull() & F.col("updated_at").isNotNull())


def new_readings(parsed: DataFrame, fact: DataFrame) -> DataFrame:
    """Raw readings whose key is not stored yet, literally: repeats all kept."""
    return extract_readings(parsed).join(stored_keys(fact), KEY, "left_anti").select(*READING_OUTPUT)


def reading_id(city_id, updated_at):
    """Stable id of a reading, a function of its key alone."""
    return uuid_from(city_id, updated_at)


def reading_values_by_key(parsed: DataFrame) -> DataFrame:
    """Per city and poll time, all other values of the latest emitted record as the struct `_w`."""
    rows = valid_documents(parsed).filter(F.col("city_id").isNotNull() & F.col("updated_at").isNotNull())
    values = F.struct(*[v for v in READING_VALUES if v not in KEY])
    return rows.groupBy(*KEY).agg(F.max_by(values, F.struct("_airbyte_emitted_at", "_airbyte_ab_id")).alias("_w"))


def append_readings(parsed: DataFrame, fact: DataFrame) -> DataFrame:
    """Fact rows to add: one per new key, values from the latest emitted record.

    The winners come out of the aggregate hash-partitioned by the key, so
    the anti join against the stored keys reuses that partitioning and only
    the stored side is shuffled.
    """
    fresh = reading_values_by_key(parsed).join(stored_keys(fact), KEY, "left_anti")
    return fresh.select(reading_id(F.col("city_id"), F.col("updated_at")).alias("reading_id"), *KEY, "_w.*").select(*FACT_COLUMNS)


def load_audit(raw: DataFrame, cities: DataFrame, conditions: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts of the raw source and the three warehouse tables."""
    parts = [
        ("raw_weather", raw),
        ("dim_city", cities),
        ("dim_weather_condition", conditions),
        ("fact_weather_readings", fact),
    ]
    counted = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in parts]
    out = counted[0]
    for part in counted[1:]:
        out = out.unionByName(part)
    return out
