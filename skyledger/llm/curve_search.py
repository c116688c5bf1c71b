"""Approximate nearest neighbour search using windows along several shifted Hilbert curves.

Corpus rows and queries are sorted together along each curve using range partitioning. Each query is
scored against the rows within a fixed radius of its positions, and the per-window results merged.

The radius needed for a target recall depends on the data, so it is calibrated: a sample of queries
is answered exactly, and the radius is set to cover the target fraction of their true neighbours. It
is small for clustered vectors, but a sizeable part of each curve for uniformly distributed
high-dimensional vectors.
"""

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    dense_rank,
    explode,
    expr,
    flatten,
    lit,
    posexplode,
    sort_array,
)

from skyledger.llm import tiles
from skyledger.llm.exact_search import exact_top_lists
from skyledger.llm.expressions import uniform
from skyledger.llm.hilbert import Curves
from skyledger.llm.words import Bags
from skyledger.operators.joins import skew_join
from skyledger.operators.numbering import number_rows
from skyledger.workspace import materialize, materialize_with_metric

_MIN_TILE_ROWS = 256

_log = logging.getLogger(__name__)


def approximate_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector: str = "embedding",
    *,
    curves: int = 16,
    recall: float = 0.95,
    probe_queries: int = 200,
    sample_rows: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate top ``k`` corpus rows for each query.

    The output has ``query_id``, a 1-based ``rank``, the corpus id and ``score``, the inner product
    of the original vectors in double precision. The row with the query's own id is excluded, and
    ties go to the smaller id. Every query gets ``k`` rows, or all candidates if there are fewer.
    The curves are fitted on at most ``sample_rows`` vectors, and ``recall`` is measured on at most
    ``probe_queries`` queries.

    Rows with a null id, a null or zero vector, or a null or non-finite component are ignored.
    Shorter vectors are zero-padded, and duplicate rows count once. The result is empty if there are
    no queries or no candidates. Other columns are not read.
    """
    queries, corpus = (
        _filter_nonzero_vectors(df, id_column, vector) for df in (queries, corpus)
    )
    # Fetch one extra neighbour, since a query may match itself.
    fetch_k = k + 1
    points, stats = materialize_with_metric(
        _deduplicate_vectors(queries, corpus, fetch_k),
        "struct(count_if(asks), count_if(NOT asks), max(size(vector)))",
    )
    query_count, corpus_count, dim = stats
    query_points, corpus_points = (
        points.where(condition).drop("asks") for condition in ("asks", "NOT asks")
    )
    if not query_count or not corpus_count:
        return tiles.ranked(
            exact_top_lists(query_points, corpus_points, fetch_k), k, id_column
        )

    sample = _some(corpus_points, corpus_count, sample_rows, seed).toArrow()["vector"]
    fitted_curves = Curves.fit(tiles.as_matrix(sample, dim, float), curves, seed)
    indexed_points = _add_curve_positions(points, fitted_curves)
    ground_truth = exact_top_lists(
        _some(query_points, query_count, probe_queries, seed), corpus_points, fetch_k
    )
    radius = max(
        _calibrate_search_radius(
            recall, tiles.ranked(ground_truth, k, "id"), indexed_points
        ),
        2 * fetch_k,
    )
    _log.info(
        "Searching %d of %d rows each way on %d curves", radius, corpus_count, curves
    )

    tile_rows = min(max(radius // 2, _MIN_TILE_ROWS), tiles.rows_per_tile(dim))
    top_lists = _search_windows(indexed_points, fetch_k, curves, radius, tile_rows)
    top_lists = _backfill_incomplete_results(
        top_lists, query_points, corpus_points, min(fetch_k, corpus_count)
    )
    results_by_vector = top_lists.join(
        query_points.toDF("query_id", "vector"), "query_id"
    ).drop("query_id")
    all_queries = queries.distinct().toDF("query_id", "vector")
    return tiles.ranked(
        skew_join(all_queries, results_by_vector, "vector"), k, id_column
    )


def _filter_nonzero_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    valid_df = tiles.select_valid_vectors(df, id_column, vector).where(
        "exists(vector, x -> x != 0)"
    )
    if dict(valid_df.dtypes)["vector"] == "array<bigint>":
        return valid_df.withColumn("vector", col("vector").cast("array<double>"))
    return valid_df


def _deduplicate_vectors(queries: DataFrame, corpus: DataFrame, k: int) -> DataFrame:
    """Deduplicate and union both inputs, flagging queries with ``asks``. Identical queries are
    searched once; of identical corpus vectors, only the ``k`` smallest ids can win a tie.
    """

    def limit_duplicates(df: DataFrame, max_copies: int, is_query: bool) -> DataFrame:
        copy_rank = dense_rank().over(Window.partitionBy("vector").orderBy("id"))
        limited_df = df.withColumn("copy_no", copy_rank).where(
            f"copy_no <= {max_copies}"
        )
        return limited_df.select(
            "id", "vector", lit(is_query).alias("asks")
        ).dropDuplicates(["id"])

    return limit_duplicates(queries, 1, True).union(limit_duplicates(corpus, k, False))


def _some(df: DataFrame, total_rows: int, max_rows: int, seed: int) -> DataFrame:
    sample_key = uniform(col("id"), lit(seed))
    return (
        df.where(sample_key < (2 * max_rows + 20) / total_rows)
        .orderBy(sample_key, "id")
        .limit(max_rows)
    )


def _add_curve_positions(points: DataFrame, fitted_curves: Curves) -> DataFrame:
    """Add ``places``, the point's position on each curve, numbered globally across all curves."""

    @arrow_udf("array<bigint>")
    def curve_keys(vectors: pa.Array) -> pa.Array:
        keys = fitted_curves.keys(
            tiles.as_matrix(vectors, len(fitted_curves.centre), float)
        )
        return Bags.of_sizes(keys.ravel(), np.full(len(keys), keys.shape[1])).to_arrow()

    entries = points.select(
        "asks",
        "id",
        F.hash("vector").alias("copy"),
        posexplode(curve_keys("vector")).alias("curve", "key"),
    )
    positions = (
        number_rows(materialize(entries), ["curve", "key", "copy", "id", "asks"])
        .groupBy("asks", "id")
        .agg(sort_array(collect_list("position")).alias("places"))
    )
    return materialize(points.join(positions, ["asks", "id"]))


def _calibrate_search_radius(
    recall: float, ground_truth: DataFrame, indexed_points: DataFrame
) -> int:
    """Return the curve distance that covers a ``recall`` fraction of the true neighbours."""
    query_positions = indexed_points.where("asks").selectExpr(
        "id AS query_id", "places AS own"
    )
    pairs = ground_truth.join(query_positions, "query_id").join(
        indexed_points.where("NOT asks"), "id"
    )
    min_distance = "array_min(zip_with(own, places, (a, b) -> abs(a - b)))"
    return (
        pairs.selectExpr(f"ceil(percentile({min_distance}, {recall}))").first()[0] or 0
    )


def _search_windows(
    indexed_points: DataFrame, k: int, curves: int, radius: int, tile_rows: int
) -> DataFrame:
    """Split the curves into tiles of ``tile_rows`` points and search those within ``radius``."""

    def tiles_within(distance: int) -> Column:
        first = f"greatest(at - {distance}, 0) div {tile_rows}"
        last = f"(at + {distance}) div {tile_rows}"
        tiles_by_curve = expr(f"transform(places, at -> sequence({first}, {last}))")
        return array_distinct(flatten(tiles_by_curve))

    queries = indexed_points.where("asks").select(
        "*", posexplode(tiles_within(radius)).alias("no", "tile")
    )
    corpus = indexed_points.where("NOT asks").withColumn(
        "tile", explode(tiles_within(0))
    )
    max_tiles_per_query = curves * (2 * radius // tile_rows + 2)
    return tiles.search_tiles(
        queries.selectExpr("*", "bigint(no) AS part"), corpus, k, max_tiles_per_query
    )


def _backfill_incomplete_results(
    top_lists: DataFrame, queries: DataFrame, corpus: DataFrame, k: int
) -> DataFrame:
    """Fall back to exact search for queries whose windows held mostly other queries."""
    is_incomplete = f"size(top) < {k}"
    top_lists, incomplete_count = materialize_with_metric(
        top_lists, f"count_if({is_incomplete})"
    )
    if not incomplete_count:
        return top_lists
    incomplete_queries = queries.join(
        top_lists.where(is_incomplete).selectExpr("query_id AS id"), "id", "semi"
    )
    return top_lists.where(f"NOT {is_incomplete}").union(
        exact_top_lists(incomplete_queries, corpus, k)
    )
