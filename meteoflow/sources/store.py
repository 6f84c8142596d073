"""Tables that jobs write: a folder of Parquet versions in front of stored tables.

::

    <root>/<table>/v=000002/part-*.parquet    a whole table, complete once Spark has written _SUCCESS
    <root>/<table>/v=000000/part-*.parquet    rows added to the stored table in `base`, if there is one

`replace` writes the next version, so that a write that stops leaves the old
table in force. `append` adds files to the version in force; the jobs that
append skip what is stored, so that a rerun after a stop completes them. A
partitioned table is read in one scan, however often it was appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from meteoflow.schemas import TABLES
from meteoflow.sources.tables import list_names, path_exists, table_path

#: Buckets of tables that are read for some cities at a time.
BUCKETS = 64
_BUCKET = ("bucket", IntegerType(), f"pmod(hash(city_id), {BUCKETS})")
#: Partitioned tables, as {table: (partition column, its type, its value)}.
PARTITIONS = {"fact_weather_readings": ("updated_date", DateType(), "to_date(updated_at)"),
              "seen_polls": _BUCKET}


class TableStore:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None, schemas: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None
        self.schemas = {**TABLES, **(schemas or {})}

    # -- layout -----------------------------------------------------------
    def _path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v={version:06d}"

    def _numbers(self, name: str) -> list[int]:
        found = [entry[2:] for entry in list_names(self.spark, f"{self.root}/{name}") if entry.startswith("v=")]
        return sorted(int(number) for number in found if number.isdigit())

    def versions(self, name: str) -> list[int]:
        """Numbers of the complete versions, oldest first; 0 stands for rows added to the base."""
        return [n for n in self._numbers(name) if n == 0 or path_exists(self.spark, f"{self._path(name, n)}/_SUCCESS")]

    def current_version(self, name: str) -> int | None:
        return max(self.versions(name), default=None)

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None or (self.base is not None and table_path(self.spark, self.base, name) is not None)

    # -- reading ----------------------------------------------------------
    def layers(self, name: str) -> tuple[DataFrame | None, DataFrame | None]:
        """(stored rows of the base, rows written here with their partition column); None for what the table lacks."""
        version = self.current_version(name)
        schema, base = self.schemas[name], None
        if not version and self.base:
            path = table_path(self.spark, self.base, name)
            base = self.spark.read.schema(schema).parquet(path) if path else None
        if version is None:
            return base, None
        if name in PARTITIONS:
            schema = StructType([*schema.fields, StructField(*PARTITIONS[name][:2])])
        return base, self.spark.read.schema(schema).parquet(self._path(name, version))

    def read(self, name: str) -> DataFrame:
        """The table as it is in force; without rows if nothing was written."""
        parts = [part.select(*self.schemas[name].names) for part in self.layers(name) if part is not None]
        return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0] if parts else self.spark.createDataFrame([], self.schemas[name])

    def read_appended(self, name: str) -> DataFrame:
        """Only the rows added to the base."""
        _, own = self.layers(name)
        return self.spark.createDataFrame([], self.schemas[name]) if own is None else own.select(*self.schemas[name].names)

    # -- writing ----------------------------------------------------------
    def _write(self, name: str, rows: DataFrame, version: int, mode: str) -> int:
        rows = rows.select(*self.schemas[name].names)
        if name in PARTITIONS:
            column, _, value = PARTITIONS[name]
            # One task a partition, but for those too large for it, which adaptive execution splits.
            writer = rows.withColumn(column, F.expr(value)).hint("rebalance", column).write.partitionBy(column)
        else:
            writer = rows.write
        writer.mode(mode).parquet(self._path(name, version))
        return version

    def replace(self, name: str, rows: DataFrame) -> int:
        """Make `rows` the whole table; returns the number of the new version."""
        return self._write(name, rows, max(self._numbers(name), default=0) + 1, "errorifexists")

    def append(self, name: str, rows: DataFrame) -> int:
        """Add rows to the table; returns the number of the version that has them."""
        return self._write(name, rows, self.current_version(name) or 0, "append")
