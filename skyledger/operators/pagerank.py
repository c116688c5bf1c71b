"""PageRank over a weighted, directed graph.

The scores are proportional to the solution of ``visits = 1 + damping * inflow(visits)``, which
needs no global sum for dangling nodes. Plain iteration takes about a hundred joins when the graph
has disconnected components, so every few steps are combined by least squares to converge faster
(reduced rank extrapolation; Sidi, "Vector extrapolation methods with applications to solution of
large systems of equations and to PageRank computations", 2008).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from skyledger.operators.joins import skew_join
from skyledger.workspace import materialize, materialize_with_metric

_STEPS = 12
# flow_0 is the residual of the equation, and flow_n is that residual after n propagation steps.
_FLOW_COLUMNS = [f"flow_{step}" for step in range(_STEPS + 1)]
_UPPER_TRIANGLE = np.triu_indices(len(_FLOW_COLUMNS))


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-7
) -> DataFrame:
    """Compute PageRank from edges with ``source``, ``target`` and ``weight`` columns.

    Returns ``node``, ``score`` and ``out_weight``. Scores sum to 1. The relative error of each
    node's visits is at most ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and below 1")
    endpoints_sql = "inline(array(struct(source AS node, weight), struct(target AS node, 0L AS weight)))"
    nodes = (
        edges.selectExpr(endpoints_sql)
        .groupBy("node")
        .agg(expr("sum(weight) AS out_weight"))
    )
    normalized_edges = skew_join(
        edges.withColumnRenamed("source", "node"), nodes, "node"
    ).selectExpr(
        "node",
        "target",
        f"{damping}d * weight / out_weight AS share",
        "bigint(NULL) AS out_weight",
    )
    # A zero-share self-loop on each node preserves its columns through a propagation step.
    transitions = materialize(
        normalized_edges.union(nodes.selectExpr("node", "node", "0d", "out_weight"))
    )
    nodes = transitions.where("out_weight IS NOT NULL").select("node", "out_weight")

    state = nodes.selectExpr("node", "0d AS visits", "1d AS residual")
    error, extrapolate = np.inf, True
    while error > tolerance:
        flows, gram_matrix = _propagate(state, transitions)
        weights, residual_weights = _solve_flow_weights(gram_matrix, extrapolate)
        state = flows.selectExpr(
            "node",
            f"visits + {_weighted_flow_sql(weights)} AS visits",
            f"{_weighted_flow_sql(residual_weights)} AS residual",
        )
        new_error = _length(residual_weights, gram_matrix)
        # Extrapolation can stall on some graphs; fall back to plain iteration, which always converges.
        error, extrapolate = new_error, extrapolate and new_error < error / 2

    score = col("visits") / state.select(F.sum("visits")).scalar()
    return state.select("node", score.alias("score")).join(nodes, "node")


def _propagate(
    state: DataFrame, transitions: DataFrame
) -> tuple[DataFrame, np.ndarray]:
    """Propagate the residual along the edges and return the flows and their Gram matrix."""
    *earlier_cols, latest_col = _FLOW_COLUMNS
    carried_cols = {"visits": "visits", **dict(zip(earlier_cols, _FLOW_COLUMNS[1:]))}
    step_aggs = [
        expr(f"sum(if(out_weight IS NULL, 0, {old})) AS {new}")
        for new, old in carried_cols.items()
    ]
    step_aggs.append(expr(f"sum(share * {latest_col}) AS {latest_col}"))
    zeros = (f"0d AS {name}" for name in earlier_cols)
    flows = state.selectExpr("node", "visits", *zeros, f"residual AS {latest_col}")
    for _ in range(_STEPS):
        flows = (
            skew_join(transitions, flows, "node")
            .groupBy(expr("target AS node"))
            .agg(*step_aggs)
        )

    dot_products_sql = ", ".join(
        f"sum({_FLOW_COLUMNS[i]} * {_FLOW_COLUMNS[j]})"
        for i, j in zip(*_UPPER_TRIANGLE)
    )
    flows, dot_products = materialize_with_metric(flows, f"array({dot_products_sql})")
    gram_matrix = np.zeros((len(_FLOW_COLUMNS), len(_FLOW_COLUMNS)))
    gram_matrix[_UPPER_TRIANGLE] = gram_matrix.T[_UPPER_TRIANGLE] = [
        value or 0 for value in dot_products
    ]
    return flows, gram_matrix


def _solve_flow_weights(
    gram_matrix: np.ndarray, extrapolate: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flow coefficients for the visits update and for the remaining residual."""
    # Adding a flow to the visits subtracts it from the residual and adds the next flow instead.
    diff_matrix = np.eye(_STEPS + 1, _STEPS) - np.eye(_STEPS + 1, _STEPS, k=-1)
    weights = np.ones(_STEPS)
    if extrapolate:
        weights = np.linalg.lstsq(
            diff_matrix.T @ gram_matrix @ diff_matrix,
            diff_matrix.T @ gram_matrix[0],
            1e-13,
        )[0]
    return weights, np.eye(_STEPS + 1)[0] - diff_matrix @ weights


def _length(weights: np.ndarray, gram_matrix: np.ndarray) -> float:
    """Return the L2 norm of a linear combination of flows, with a margin for cancellation error."""
    rounding_error = np.finfo(float).eps * (
        abs(weights) @ abs(gram_matrix) @ abs(weights)
    )
    return np.sqrt(abs(weights @ gram_matrix @ weights) + rounding_error)


def _weighted_flow_sql(weights: np.ndarray) -> str:
    return " + ".join(
        f"{weight:.17e} * {flow}" for weight, flow in zip(weights, _FLOW_COLUMNS)
    )
