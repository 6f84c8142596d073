"""Comparing stored readings with their raw documents, and setting them right."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.operators.loading import KEY, reading_values_by_key
from meteoflow.schemas import FACT_COLUMNS, READING_COLUMNS

_VALUES = [name for name, _ in READING_COLUMNS if name not in KEY]
_KEYED = "city_id is not null and updated_at is not null"


def reconcile(parsed: DataFrame, fact: DataFrame) -> DataFrame:
    """Per day of poll time, how raw documents and stored facts differ, by their city and poll time.

    missing readings were never stored, unbacked facts have no raw document,
    and of differing ones no stored copy has the values of the raw reading.
    """
    raw = reading_values_by_key(parsed).select(*KEY, F.col("_w").alias("_raw"))
    stored = fact.where(_KEYED).select(*KEY, F.struct(*_VALUES).alias("_stored"))
    keys = stored.join(raw, KEY, "full_outer").groupBy(*KEY).agg(
        F.bool_or(F.col("_raw").isNotNull()).alias("raw"), F.bool_or(F.col("_stored").isNotNull()).alias("stored"),
        F.bool_or(F.col("_raw").eqNullSafe(F.col("_stored"))).alias("equal"))
    return keys.groupBy(F.to_date("updated_at").alias("day")).agg(
        F.count_if("raw").alias("raw_keys"), F.count_if("stored").alias("stored_keys"),
        F.count_if(F.col("raw") & ~F.col("stored")).alias("missing"), F.count_if(F.col("stored") & ~F.col("raw")).alias("unbacked"),
        F.count_if(F.col("raw") & F.col("stored") & ~F.col("equal")).alias("differing"))


def without_repeats(fact: DataFrame) -> DataFrame:
    """Facts with one row for each city and poll time, the one with the smallest reading_id; rows without a key all stay."""
    first = fact.where(_KEYED).groupBy(*KEY).agg(F.min_by(F.struct(*FACT_COLUMNS), "reading_id").alias("_f"))
    return first.select("_f.*").unionByName(fact.where(f"not ({_KEYED})").select(*FACT_COLUMNS))


def restated(fact: DataFrame, parsed: DataFrame) -> DataFrame:
    """Facts with the values of their raw documents, nulls included; those without a document as they are."""
    joined = fact.join(reading_values_by_key(parsed), KEY, "left")
    found = F.col("_w").isNotNull()
    return joined.select("reading_id", *KEY, *[F.when(found, F.col(f"_w.{v}")).otherwise(F.col(v)).alias(v) for v in _VALUES]).select(
        *FACT_COLUMNS)
