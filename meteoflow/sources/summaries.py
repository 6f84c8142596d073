"""Summaries of tables that only grow, kept up to date file by file.

A summary such as a maximum or a sum per key need not read a whole table
again after each append: only the files that no earlier part of the summary
covers are read. A part counts once its list of files is written, which is a single
small file, so that a stop before that leaves nothing counted twice. Where files are
gone because the table was rewritten, their parts no longer count and the
files of today are summarised instead.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from meteoflow.sources.store import TableStore

FILES = StructType([StructField("part", StringType()), StructField("file", StringType())])


def summary_schemas(name: str, schema: StructType) -> dict[str, StructType]:
    """What a TableStore has to know to hold the summary `name` with rows of `schema`."""
    return {name: StructType([*schema.fields, StructField("part", StringType())]), f"{name}_files": FILES}


def table_files(table: DataFrame) -> set[str]:
    """The files that a table is read from."""
    return {unquote(path) for path in table.inputFiles()}


def summary_of(store: TableStore, name: str, table: DataFrame, summarize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of summarize() over all files of `table`, of which only new ones are read now.

    A key can have one row for each part; the caller adds them up.
    """
    parts, files = defaultdict(set), table_files(table)
    for row in store.read(f"{name}_files").collect():
        parts[row["part"]].add(row["file"])
    valid = {part: own for part, own in parts.items() if own <= files}
    fresh = sorted(files.difference(*valid.values()))
    if fresh:
        part = uuid.uuid4().hex
        rows = summarize(store.spark.read.schema(table.schema).parquet(*fresh))
        store.append(name, rows.withColumn("part", F.lit(part)))
        store.append(f"{name}_files", store.spark.createDataFrame([(part, file) for file in fresh], FILES).coalesce(1))
        valid[part] = set(fresh)
    return store.read(name).where(F.col("part").isin(list(valid))).drop("part")
