"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortrec.plans.workspace import write_run_table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) links; the component is its
    smallest node. Each round points nodes at their smallest neighbour, from both
    ends in turn, so chains shrink by a factor and stars are done at once. Rounds end
    when no link changes."""
    edges = _toward_smaller(links.select(F.col("a").alias("high"), F.col("b").alias("low")))
    edges, before = write_run_table(edges, "links"), None
    while (state := _fingerprint(edges)) != before:
        before = state
        # Larger neighbours of each node move to its smallest neighbour.
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("least"))
        moved = both.where("low > high").join(smallest, "high").select(
            F.col("low").alias("high"), F.least("high", "least").alias("low"))
        # Then each node and its other smaller neighbours move to the smallest of them.
        moved = write_run_table(_toward_smaller(moved), "links")
        smallest = moved.groupBy("high").agg(F.min("low").alias("least"))
        edges = write_run_table(_toward_smaller(
            moved.join(smallest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(smallest.select("high", F.col("least").alias("low")))), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _toward_smaller(edges: DataFrame) -> DataFrame:
    return edges.where("high != low").select(
        F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())
