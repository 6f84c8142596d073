"""Connected components of a graph that lies in a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.steps import finished
from meteoflow.sources.tables import written_rounds


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node of `links` (a long, b long); the root is the same for all connected nodes.

    Each round points every node to its smallest neighbour and contracts the
    links accordingly, so their number shrinks quickly; nothing but a count
    comes to the driver.
    """
    with written_rounds(links.sparkSession) as written:
        links = written(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct())
        nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
        roots = nodes.select("node", F.col("node").alias("root"))
        while not links.isEmpty():
            both = links.union(links.select("b", "a"))
            step = written(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("to")))
            roots = written(roots.join(step, F.col("root") == F.col("a"), "left")
                            .select("node", F.coalesce("to", "root").alias("root")))
            ends = step.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
            links = written(links.join(step, "a").join(ends, "b").select(F.col("to").alias("a"), F.col("to_b").alias("b"))
                            .where("a <> b").distinct())
        return finished(roots)
