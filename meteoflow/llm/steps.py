"""Steps of a job whose results are written before the next one reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meteoflow.sources.tables import materialize

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def finished(df: DataFrame) -> DataFrame:
    """Compute `df` once into the checkpoint folder, and let go of the shuffle files that this took.

    They would otherwise lie on the executors' disks until the job ends.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        return materialize(df.select("*"))  # the setting holds for plans made from now on
    finally:
        conf.set(_CLEANUP, before)
