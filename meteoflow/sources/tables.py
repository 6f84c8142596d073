"""Locating and reading the Parquet tables a job works on.

A table named ``t`` in a folder is ``<folder>/t.parquet`` (a file or a
directory of part files) or ``<folder>/t``. Reads use the declared schemas,
so nothing is inferred from the data and every column keeps its type.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meteoflow.schemas import TABLES


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when the path is an existing directory."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def total_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Sum of the sizes of the given files, from file-system metadata only."""
    total = 0
    for path in paths:
        fs, hpath = _hadoop_path(spark, path)
        total += int(fs.getFileStatus(hpath).getLen())
    return total


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a directory (empty when it does not exist)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


@contextmanager
def written_once(df: DataFrame, folder: str) -> Iterator[DataFrame]:
    """`df`, computed once into a new folder below `folder` that is removed afterwards."""
    spark, path = df.sparkSession, f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, hpath = _hadoop_path(spark, path)
        fs.delete(hpath, True)


def table_path(spark: SparkSession, folder: str, name: str) -> str | None:
    """The path of table `name` in `folder`, or None."""
    for candidate in (f"{folder}/{name}.parquet", f"{folder}/{name}"):
        if path_exists(spark, candidate):
            return candidate
    return None


def read_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table `name` from `folder` with its declared schema."""
    path = table_path(spark, folder, name)
    if path is None:
        raise FileNotFoundError(f"table {name!r} not found in {folder}")
    return spark.read.schema(schema or TABLES[name]).parquet(path)


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a Parquet table as a file stream.

    A directory is watched for new files. A single file is read through its
    parent folder with a file-name filter, since the stream source needs a
    directory.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(parent)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for a local session without one.

    On a cluster `spark.checkpoint.dir` must name shared storage, so that a
    checkpoint survives the loss of the executor that wrote it; only a local
    session without one gets a private temporary folder.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for checkpoints and job output")
        base = tempfile.mkdtemp(prefix="meteoflow-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for job output under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/meteoflow/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into the checkpoint folder and read it from there.

    Used where several outputs share one expensive intermediate result; the
    files live on the shared checkpoint storage, so losing an executor does
    not lose them, and the lineage behind them is cut.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def written_rounds(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that computes a DataFrame once into new files, which are removed afterwards.

    It is for loops that join what the round before left. A checkpoint keeps
    the size that Spark estimated, for a join the product of both sides, so
    that the number of its digits would multiply in each round until the
    driver fails; files have their real size.
    """
    folder = scratch_dir(spark, "rounds")
    with ExitStack() as written:
        yield lambda df: written.enter_context(written_once(df, folder))
