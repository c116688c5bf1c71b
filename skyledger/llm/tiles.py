"""What both vector searches share: scoring one tile, and merging the tiles' top lists.

A top list is an array of ``cost``, the negated score, and ``id``. Sorted, it has the best first,
with ties going to the smaller id.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    get,
    posexplode,
    sort_array,
)
from pyspark.sql.types import FloatType, IntegralType

from skyledger.llm.expressions import let
from skyledger.llm.words import Bags, concat_ranges

# One side of a tile holds at most so many vectors, and so many of their components.
_MAX_TILE_ROWS = 1 << 14
_MAX_TILE_COMPONENTS = 1 << 22
# Scores that a task holds at one time.
_SCORES_PER_BATCH = 1 << 20
_FAN_IN = 16
_MAX_SCORE = 2**63 - 1


def select_valid_vectors(rows: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that have an id and only finite components."""
    component = rows.select(vector).schema[0].dataType.elementType
    kind = "float" if isinstance(component, FloatType) else "double"
    kind = "bigint" if isinstance(component, IntegralType) else kind
    return rows.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector).cast(f"array<{kind}>").alias("vector"),
    ).where(
        "id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('Infinity'))"
    )


def rows_per_tile(width: int) -> int:
    """How many vectors of ``width`` components one side of a tile may have."""
    return max(1, min(_MAX_TILE_ROWS, _MAX_TILE_COMPONENTS // max(width, 1)))


def search_tiles(
    queries: DataFrame, corpus: DataFrame, k: int, parts: int
) -> DataFrame:
    """Per ``query_id``, the ``top`` list of its ``k`` best among the corpus rows of its tiles.

    Both inputs have ``tile``, ``id`` and ``vector``. A query's tiles are numbered by ``part``, from
    0 to below ``parts``. Their lists are merged in a tree, so no group holds more than a few.
    """
    score = "bigint" if dict(corpus.dtypes)["vector"] == "array<bigint>" else "double"
    asking = queries.selectExpr(
        "tile AS asked", "id AS query_id", "vector AS query", "part"
    )
    lists = (
        asking.groupBy("asked")
        .cogroup(corpus.select("tile", "id", "vector").groupBy("tile"))
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k, score == "bigint"),
            f"query_id bigint, part bigint, top array<struct<cost:{score},id:bigint>>",
        )
    )
    entries = sort_array(flatten(collect_list("top")))
    merged = F.slice(let(entries, _deduplicate_adjacent), 1, k).alias("top")
    while parts > 1:
        lists = lists.groupBy("query_id", expr(f"part div {_FAN_IN} AS part")).agg(
            merged
        )
        parts = -(-parts // _FAN_IN)
    return lists.drop("part")


def ranked(lists: DataFrame, k: int, id_column: str) -> DataFrame:
    """One row for each of the first ``k`` entries of a top list that are not the query itself."""
    others = F.filter("top", lambda entry: entry.id != col("query_id"))
    return lists.select("query_id", posexplode(F.slice(others, 1, k))).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        col("col.id").alias(id_column),
        (0 - col("col.cost")).alias("score"),
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """The vectors as rows, padded with zeros to ``width`` components."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros(len(sizes) * width, dtype)
    matrix[concat_ranges(np.arange(len(sizes)) * width, sizes)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix.reshape(len(sizes), width)


def _deduplicate_adjacent(entries: Column) -> Column:
    return F.filter(
        entries, lambda entry, at: ~entry.id.eqNullSafe(get(entries, at - 1).id)
    )


def _search_tile(
    asking: pa.Table, corpus: pa.Table, k: int, integral: bool
) -> pa.Table:
    ids, rows = np.unique(corpus["id"].to_numpy(), return_index=True)
    sides = asking["query"], corpus["vector"].take(rows)
    width = max(pc.max(pc.list_value_length(side)).as_py() or 1 for side in sides)
    queries, vectors = (
        as_matrix(side, width, np.int64 if integral else float) for side in sides
    )
    k = min(k, len(ids))
    best = np.zeros((len(queries), k), int)
    scores = np.zeros((len(queries), k), queries.dtype)
    if best.size:
        select = (
            _integer_selector(vectors, k) if integral else _float_selector(vectors, k)
        )
        step = max(1, _SCORES_PER_BATCH // max(len(ids), k * width))
        for start in range(0, len(queries), step):
            some = slice(start, start + step)
            best[some], scores[some] = select(queries[some])
    order = np.argsort(-scores, axis=1, kind="stable")
    costs, found = (
        np.take_along_axis(part, order, 1).ravel() for part in (-scores, ids[best])
    )
    entries = pa.StructArray.from_arrays([costs, found], ["cost", "id"])
    top = Bags.of_sizes(found, np.full(len(queries), k)).to_arrow(entries)
    return pa.table(
        {"query_id": asking["query_id"], "part": asking["part"], "top": top}
    )


def _integer_selector(vectors: np.ndarray, k: int):
    """Exact integer scores: in doubles while no sum can pass 2**53, else in big integers."""
    doubles = vectors.astype(float)
    bound = np.abs(doubles).sum(axis=1).max()

    def select(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if np.abs(queries.astype(float)).max() * bound < 2**52:
            scores = queries.astype(float) @ doubles.T
        else:
            exact = queries.astype(object) @ vectors.astype(object).T
            scores = exact.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
        best = _top_k_columns(scores, k)
        return best, np.take_along_axis(scores, best, 1)

    return select


def _float_selector(vectors: np.ndarray, k: int):
    """A matrix product rounds by position. So equal vectors share one column of it, and the
    chosen ones are scored again from left to right, which gives the same sum in every tile.
    """
    as_bytes = vectors.view(np.dtype((np.void, vectors[0].nbytes))).ravel()
    _, firsts, copy_of = np.unique(as_bytes, return_index=True, return_inverse=True)
    original = firsts[copy_of]
    copies = np.flatnonzero(original != np.arange(len(vectors)))

    def select(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores = np.fmax(queries @ vectors.T, -np.inf)
        scores[:, copies] = scores[:, original[copies]]
        best = _top_k_columns(scores, k)
        return best, np.cumsum(queries[:, None] * vectors[best], axis=2)[:, :, -1]

    return select


def _top_k_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Per row, the columns of its ``k`` highest scores, in column order; ties go to the left."""
    last = np.partition(scores, -k, axis=1)[:, [-k]]
    chosen = scores >= last
    crowded = np.flatnonzero(np.count_nonzero(chosen, axis=1) > k)
    tied = scores[crowded] == last[crowded]
    above = chosen[crowded] & ~tied
    chosen[crowded] = above | tied & (
        tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True)
    )
    return np.flatnonzero(chosen).reshape(-1, k) % scores.shape[1]
