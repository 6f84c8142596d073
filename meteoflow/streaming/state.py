"""State of a stream as a table that each batch only adds to.

A batch writes the new rows of the keys it changed; the newest row of a key is
in force. So what is written follows the batch, not the number of keys. Every now
and then the rows in force are written as a new version, which ends the growth.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from meteoflow.sources.store import TableStore

#: Batches between two rewrites of the state.
REWRITE_EVERY = 100


def changing(schema: StructType) -> StructType:
    """The schema of a state table for rows of `schema`."""
    return StructType([*schema.fields, StructField("written", LongType())])


def in_force(store: TableStore, name: str, key: str) -> DataFrame:
    """The newest row of every key."""
    rows = store.read(name)
    values = [c for c in rows.columns if c != "written"]
    return rows.groupBy(key).agg(F.max_by(F.struct(*values), "written").alias("_r")).select("_r.*")


def add_changes(store: TableStore, name: str, key: str, rows: DataFrame, batch_id: int) -> None:
    """Put `rows` in force for their keys."""
    written = F.lit(time.time_ns())
    store.append(name, rows.withColumn("written", written))
    if batch_id % REWRITE_EVERY == REWRITE_EVERY - 1:
        store.replace(name, in_force(store, name, key).withColumn("written", written))
