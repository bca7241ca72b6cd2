"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorcast.session import materialize


def _only_stars(edges: DataFrame) -> bool:
    """Whether each node that hangs on another one hangs on one only, and carries none itself."""
    ends = (edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs"))
            .union(edges.select("b", F.lit(0))).groupBy("node")
            .agg(F.sum("hangs").alias("hangs"), F.count(F.lit(1)).alias("ends")))
    return ends.where("hangs > 0 and ends > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every node of ``links``.

    ``links`` has columns ``a`` and ``b``. Each step hangs the neighbours of every node onto the
    smallest of them, first the larger neighbours, then the smaller ones, until only stars are
    left; the number of steps grows with the logarithm of the graph's size. Steps are joins
    and minima that combine before the shuffle, so a node with very many links is no obstacle.
    """
    ordered = lambda df: df.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(ordered(links), "links")
    while not _only_stars(edges):
        # a > b in every edge. Larger neighbours of a node go to its smallest neighbour.
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                                    F.col("m").alias("b")))
        # Smaller neighbours of a node, and the node, go to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = materialize(ordered(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                                    .union(least.select("a", F.col("m").alias("b")))), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def component_of(df: DataFrame, column: str, known: DataFrame, name: str) -> DataFrame:
    """``df`` with the component of ``column`` as ``name``; a node that is not ``known`` is its own."""
    of = known.select(F.col("node").alias(column), F.col("component").alias(name))
    return df.join(of, column, "left").withColumn(name, F.coalesce(name, column))


def add_links(known: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``known`` after further ``links``. Only links between components cost steps."""
    joins = component_of(component_of(links, "a", known, "of_a"), "b", known, "of_b").where("of_a <> of_b")
    joins = materialize(joins.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).distinct(), "joins")
    if joins.isEmpty():
        return known
    merged = connected_components(joins)
    moved = component_of(known, "component", merged, "now").select("node", F.col("now").alias("component"))
    return materialize(moved.union(merged.join(known, "node", "left_anti").select("node", "component")), "components")
