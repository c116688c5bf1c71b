"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): each
iteration merges every node into a nearby node with a low hash. The graph shrinks by a constant
factor regardless of its diameter, and each iteration costs a pre-aggregated minimum and a few joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from skyledger.operators.joins import salted_join, skew_join
from skyledger.workspace import materialize, materialize_with_metric


def build_edges_by_keys(df: DataFrame, node_col: str, keys: Sequence[str]) -> DataFrame:
    """Build edges (``a``, ``b``) between nodes whose rows have equal, non-null ``keys``.

    Each node is linked to the minimum node in its group, forming a star graph instead of a clique.
    """
    hubs = (
        df.groupBy(*keys)
        .agg(F.min(node_col).alias("a"), F.max(node_col).alias("_greatest"))
        .where("a != _greatest")
    )
    return salted_join(df, hubs, keys, spread_by=node_col).selectExpr(
        "a", f"{node_col} AS b"
    )


def with_component(
    df: DataFrame, node_col: str, links: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``component``, the minimum node ID reachable from ``node_col``.

    ``links`` is an undirected edge list with columns ``a`` and ``b``. Components are computed
    separately for each value of the ``within`` columns, which must exist in both inputs.
    """
    roots = _find_component_roots(links, within)
    component_ids = roots.groupBy(*within, "leader").agg(
        F.min("node").alias("component")
    )
    labels = salted_join(
        roots, component_ids, [*within, "leader"], spread_by="node"
    ).drop("leader")
    labelled = skew_join(
        df, labels.withColumnRenamed("node", node_col), [*within, node_col], "left"
    )
    return materialize(
        labelled.withColumn("component", coalesce("component", node_col))
    )


def with_component_size(
    df: DataFrame, node_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``component_size``, the number of rows in each row's component."""
    keys = [*within, "component"]
    sizes = df.groupBy(*keys).agg(expr("count(*) AS component_size"))
    return salted_join(df, sizes, keys, spread_by=node_col)


def _find_component_roots(links: DataFrame, within: Sequence[str]) -> DataFrame:
    """Map each ``node`` that has an edge to a ``leader`` shared by its entire component."""
    leader_mappings = []
    links, edge_count = _deduplicate_edges(links, within)
    while edge_count or not leader_mappings:
        leaders = materialize(_leaders(links, within, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        contracted = _replace_with_root(
            _replace_with_root(links, "a", leaders, within), "b", leaders, within
        )
        links, edge_count = _deduplicate_edges(contracted, within)
    # Compose the mappings in reverse order so the large early ones are joined only once.
    roots = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        roots = _replace_with_root(leaders, "leader", roots, within)
    return materialize(roots)


def _deduplicate_edges(
    links: DataFrame, within: Sequence[str]
) -> tuple[DataFrame, int]:
    normalized = links.where("a != b").selectExpr(
        *within, "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_with_metric(normalized.distinct())


def _leaders(links: DataFrame, within: Sequence[str], seed: int) -> DataFrame:
    """Choose a leader for each node.

    The leader is the node's minimum-hash neighbour, or that neighbour's own minimum-hash neighbour
    if its hash is lower. The second hop contracts the star around a high-degree node in a single
    iteration.
    """

    def sort_key_sql(node_col: str) -> str:
        return f"struct(xxhash64({seed}, {node_col}) AS hash, {node_col} AS id)"

    one_hop = (
        links.selectExpr(*within, "stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy(*within, "node")
        .agg(expr(f"min({sort_key_sql('neighbour')}).id AS leader"))
    )
    two_hop = _replace_with_root(
        one_hop.withColumn("second", col("leader")), "second", one_hop, within
    )
    leader_sql = f"least({sort_key_sql('leader')}, {sort_key_sql('second')}).id"
    return two_hop.selectExpr(*within, "node", f"{leader_sql} AS leader")


def _replace_with_root(
    df: DataFrame, column: str, leaders: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Replace the node in ``column`` with its leader, if it has one."""
    targets = leaders.selectExpr(*within, f"node AS {column}", "leader AS _target")
    joined = skew_join(df, targets, [*within, column], "left")
    return joined.withColumn(column, coalesce("_target", column)).drop("_target")
