"""Connected components of an edge table, by alternating star contraction.

Each pass links every node to the smallest node it sees, first over all neighbours and then over the
smaller ones, until all edges point straight at the smallest node of their component. The number of
passes grows with the logarithm of the component size. No component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.workspace import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Repeated edges and loops are harmless, edges with a null end are ignored, and nodes without any
    edge to another node are left out.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = materialize(edges.where("a != b").select(larger, smaller).distinct())
    state = _state(edges)
    while state[0]:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionAll(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = both.join(nearest, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        lowest = wide.groupBy("a").agg(F.min("b").alias("m"))
        rest = wide.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(rest.unionAll(lowest.select("a", F.col("m").alias("b"))).distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
