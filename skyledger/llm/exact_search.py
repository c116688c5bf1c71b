"""Exact top-k inner product search that scores every query block against every corpus shard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from skyledger.llm import tiles


def exact_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector: str = "embedding",
    *,
    tile_rows: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, corpus id, ``score``.

    Self-matches (same id) are excluded, and ties are broken by the smaller id. Integer vectors get
    exact integer scores, which saturate at 64 bits; all other types are scored as doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Rows that share an id are treated as duplicates and count once. The
    result is empty if there are no queries or no candidates. Other columns are not read.

    ``tile_rows`` is the number of rows per query block and per corpus shard. By default it is
    derived from the vector dimension.
    """
    queries, corpus = (
        tiles.select_valid_vectors(df, id_column, vector) for df in (queries, corpus)
    )
    return tiles.ranked(
        exact_top_lists(queries, corpus, k + 1, tile_rows), k, id_column
    )


def exact_top_lists(
    queries: DataFrame, corpus: DataFrame, k: int, tile_rows: int | None = None
) -> DataFrame:
    """Return the ``top`` list of matches in the whole corpus for each ``query_id``.

    Both inputs must have ``id`` and ``vector`` columns.
    """
    if queries.dtypes != corpus.dtypes:
        queries, corpus = (
            df.withColumn("vector", col("vector").cast("array<double>"))
            for df in (queries, corpus)
        )
    n_blocks, n_shards = (_count_tiles(df, tile_rows) for df in (queries, corpus))
    replicated_queries = queries.selectExpr(
        "*", f"explode(sequence(0L, {n_shards - 1})) AS part"
    )
    replicated_corpus = corpus.selectExpr(
        "*", f"explode(sequence(0L, {n_blocks - 1})) AS block"
    )
    return tiles.search_tiles(
        replicated_queries.selectExpr(
            "*", f"pmod(xxhash64(id), {n_blocks}) * {n_shards} + part AS tile"
        ),
        replicated_corpus.selectExpr(
            "*", f"block * {n_shards} + pmod(xxhash64(id), {n_shards}) AS tile"
        ),
        k,
        n_shards,
    )


def _count_tiles(vectors: DataFrame, tile_rows: int | None) -> int:
    n_rows, max_dim = vectors.agg(count("*"), F.max(size("vector"))).first()
    return n_rows // (tile_rows or tiles.rows_per_tile(max_dim or 0)) + 1
