"""Zones: neighbouring cities under the same road alert.

Cities are points on a sphere, sorted into cubic cells so small that all
cities of a cell are neighbours. Zones are therefore built from cells: most
pairs of cells are near or far as a whole, and single cities are compared
only between cells that may be either and are not in one zone already. Points
in space need no special case at the 180th meridian or the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.rules import RULES
from meteoflow.sources.tables import materialize, written_rounds

EARTH_RADIUS_KM = 6371.0
#: Cells along the distance within which cities are neighbours.
CELLS = 4
_AXES = ("x", "y", "z")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node of `links` (a, b); connected nodes have the same root.

    Each round moves every node to the lowest node linked with it, or itself,
    and keeps the links that still join two nodes. What is lowest is drawn anew
    in each round, so that a chain of any order shrinks by a fixed share.
    """
    with written_rounds(links.sparkSession) as written:
        links = written(links.where("a <> b").distinct())
        roots = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node"))
        turn = 0
        while not links.isEmpty():
            turn += 1

            def drawn(node: str, turn: int = turn) -> Column:
                return F.struct(F.xxhash64(node, F.lit(turn)).alias("draw"), F.col(node).alias("node"))

            moves = written(links.union(links.select("b", "a")).groupBy(F.col("a").alias("from")).agg(F.min(drawn("b")).alias("low"))
                            .select("from", F.least("low", drawn("from"))["node"].alias("to")))
            roots = written(roots.join(moves, F.col("root") == F.col("from"), "left").select("node", F.coalesce("to", "root").alias("root")))
            links = written(links.join(moves, F.col("a") == F.col("from")).select(F.col("to").alias("a"), "b")
                            .join(moves, F.col("b") == F.col("from")).select("a", F.col("to").alias("b")).where("a <> b").distinct())
        return materialize(roots)


def _squared_distance(a: str, b: str) -> Column:
    return sum(((F.col(f"{a}.{axis}") - F.col(f"{b}.{axis}")) ** 2 for axis in _AXES), F.lit(0))


def _cell_pairs(cells: DataFrame) -> DataFrame:
    """(a, b, apart): pairs of cells under one rule that may hold neighbours, with their squared distance in cells."""

    def block(*shift: Column) -> Column:
        return F.struct("cell.rule_order", *[(F.floor(F.col(f"cell.{axis}") / CELLS) + s).alias(axis) for axis, s in zip(_AXES, shift)])

    steps = F.array(*[F.struct(*[F.lit(s).alias(axis) for axis, s in zip(_AXES, (x, y, z))])
                      for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    around = cells.select(F.col("cell").alias("b"), "cell", F.explode(steps).alias("step")).select(
        "b", block(*[F.col(f"step.{axis}") for axis in _AXES]).alias("block"))
    return (cells.select(F.col("cell").alias("a"), block(*[F.lit(0)] * 3).alias("block")).join(around, "block").where("a < b")
            .select("a", "b", _squared_distance("a", "b").alias("apart")).where(F.col("apart") <= (CELLS + math.sqrt(3)) ** 2))


def _zone_cells(points: DataFrame, reach: float) -> DataFrame:
    """(cell, root) of every cell that shares its zone with another; `reach` is the distance of neighbours in space."""
    pairs = materialize(_cell_pairs(points.select("cell").distinct()))
    near = F.col("apart") <= (CELLS - math.sqrt(3)) ** 2
    roots = connected_components(pairs.where(near).select("a", "b"))

    def rooted(rows: DataFrame, side: str) -> DataFrame:
        found = roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
        return rows.join(found, side, "left").withColumn(f"root_{side}", F.coalesce(f"root_{side}", side))

    unsure = rooted(rooted(pairs.where(~near), "a"), "b").where("root_a <> root_b")
    places = points.select("cell", "point").distinct()
    met = (unsure.join(places.select(F.col("cell").alias("a"), F.col("point").alias("p")), "a")
           .join(places.select(F.col("cell").alias("b"), F.col("point").alias("q")), "b")
           .where(_squared_distance("p", "q") <= reach ** 2).select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    joined = connected_components(met).select(F.col("node").alias("root_cell"), F.col("root").alias("last"))
    return rooted(points.select(F.col("cell").alias("a")).distinct(), "a").join(
        joined, F.col("root_a") == F.col("root_cell"), "left").select(F.col("a").alias("cell"), F.coalesce("last", "root_a").alias("root"))


def alert_zones(alerts: DataFrame, snapshot: DataFrame, radius_km: float) -> DataFrame:
    """Each alert with the zone of its city: all cities under the same rule that steps of at most `radius_km` connect.

    A zone is named after its smallest city name; `zone_peak` is its most
    severe value. A city without valid coordinates is a zone of its own.
    """
    reach = max(2 * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2)), 1e-7)
    lat, lon = F.radians("latitude"), F.radians("longitude")
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    point = F.struct((F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    cell = F.struct("rule_order", *[F.floor(F.col(f"point.{axis}") * (CELLS / reach)).alias(axis) for axis in _AXES])
    placed = materialize(alerts.select("city_name", "rule_order", "alert_type", "value")
                         .join(snapshot.select("city_name", F.when(valid, point).alias("point")), "city_name")
                         .withColumn("cell", F.when(F.col("point").isNotNull(), cell)))
    points = placed.where("cell is not null")
    zoned = materialize(points.join(_zone_cells(points, reach), "cell").select("city_name", "rule_order", "alert_type", "value", "root"))
    low = F.col("alert_type").isin([rule.alert_type for rule in RULES if not rule.above])
    zones = zoned.groupBy("root").agg(
        F.min("city_name").alias("zone"), F.count(F.lit(1)).alias("zone_cities"), F.min("value").alias("least"), F.max("value").alias("most"))
    together = zoned.join(zones, "root").withColumn("zone_peak", F.when(low, F.col("least")).otherwise(F.col("most")))
    alone = placed.where("cell is null").select(
        "city_name", "rule_order", "alert_type", "value", F.col("city_name").alias("zone"), F.lit(1).cast("long").alias("zone_cities"),
        F.col("value").alias("zone_peak"))
    return together.select(*alone.columns).union(alone)
