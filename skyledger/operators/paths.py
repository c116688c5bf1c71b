"""Shortest paths over directed edges with the columns ``source`` and ``target``.

Both searches expand only the nodes updated in the previous iteration and run until convergence.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from skyledger.operators.joins import skew_join
from skyledger.operators.numbering import number_rows
from skyledger.workspace import materialize, materialize_with_metric


def hop_counts(edges: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and the minimum number of ``hops`` for every reachable pair.

    The breadth-first searches from 64 sources are packed into one row as a bitmask (Then et al.,
    "The more the merrier: efficient multi-source graph traversal", VLDB 2014).
    """
    edges = materialize(edges.selectExpr("source AS node", "target").distinct())
    endpoints = edges.selectExpr("explode(array(node, target)) AS node")
    nodes = number_rows(endpoints.distinct(), ["node"])
    state = nodes.selectExpr(
        "node",
        "position DIV 64 AS word",
        "shiftleft(1L, int(position % 64)) AS reached",
        "reached AS fresh",
    )
    levels, has_frontier = [], True
    while has_frontier:
        frontier_edges = skew_join(state.where("fresh != 0"), edges, "node")
        state, has_frontier = materialize_with_metric(
            state.selectExpr("node", "word", "reached", "0L AS arriving")
            .union(frontier_edges.selectExpr("target", "word", "0L", "fresh"))
            .groupBy("node", "word")
            .agg(
                expr("bit_or(reached) | bit_or(arriving) AS reached"),
                expr("bit_or(arriving) & ~bit_or(reached) AS fresh"),
            ),
            "count_if(fresh != 0)",
        )
        levels.append(
            state.where("fresh != 0").withColumn("hops", lit(len(levels) + 1))
        )
    reachable_pairs = (
        reduce(DataFrame.union, levels)
        .withColumn("bit", expr("explode(sequence(0, 63))"))
        .where("bit_get(fresh, bit) = 1")
        .selectExpr("word * 64 + bit AS position", "node AS target", "hops")
    )
    sources = nodes.withColumnRenamed("node", "source")
    return skew_join(reachable_pairs, sources, "position").select(
        "source", "target", "hops"
    )


def shortest_distances(
    edges: DataFrame, start_nodes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the shortest ``distance`` from the ``node`` in ``start_nodes`` to each reachable node.

    Each value of ``group_cols`` identifies a separate graph. Edge ``length`` must be non-negative.
    """
    keys = [*group_cols, "node"]
    edges = edges.selectExpr(*group_cols, "source AS node", "target", "length")
    state = start_nodes.selectExpr(*keys, "0d AS distance", "true AS improved")
    has_frontier = True
    while has_frontier:
        frontier_edges = skew_join(edges, state.where("improved"), keys)
        state, has_frontier = materialize_with_metric(
            state.selectExpr(*keys, "distance", "distance AS known")
            .union(
                frontier_edges.selectExpr(
                    *group_cols, "target", "distance + length", "NULL"
                )
            )
            .groupBy(*keys)
            .agg(
                expr("min(distance) AS distance"),
                expr("NOT min(distance) <=> min(known) AS improved"),
            ),
            "count_if(improved)",
        )
    return state.drop("improved")
