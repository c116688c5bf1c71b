"""Tests for exact and approximate vector search against a brute-force reference."""

import itertools
import math

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger.llm import jobs
from skyledger.llm.curve_search import approximate_top_k
from skyledger.llm.exact_search import exact_top_k
from skyledger.llm.hilbert import hilbert_index
from tests.support import collect_rows

INVALID_VECTORS = [
    (901, None),
    (902, [1.0, None]),
    (903, [math.nan, 1.0]),
    (904, [math.inf, 1.0]),
]


def table(spark, rows, element_type="double"):
    vectors = spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>"
    )
    return vectors.selectExpr(
        "*", "'x' AS id", "1 AS vector", "2 AS score", "3 AS tile"
    )


def brute_force_top_k(queries, corpus, k):
    results = []
    for query_id, query in dict(queries).items():
        products = {
            vec_id: [a * b for a, b in zip(query, vec)]
            for vec_id, vec in corpus
            if vec_id != query_id
        }
        scores = {
            vec_id: [0, *itertools.accumulate(terms)][-1]
            for vec_id, terms in products.items()
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(results)


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


class TestExactSearch:
    def test_job_matches_reference_sql(self, spark, corpus_dir):
        with duckdb.connect() as connection:
            connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
                "embeddings"
            )
            expected = connection.sql(jobs.QUANTIZED_TOP_MATCHES_SQL).to_arrow_table()
        result = jobs.quantized_top_matches(spark, corpus_dir).toArrow()
        assert result.schema.names == expected.schema.names
        assert result.schema.types == expected.schema.types
        assert sorted(collect_rows(result)) == sorted(collect_rows(expected))

    def test_ties_and_duplicates_across_many_tiles(self, spark):
        rows = list(
            enumerate(np.random.default_rng(0).integers(-1, 2, (200, 3)).tolist())
        )
        corpus = table(spark, rows + rows[:40], "int")
        result = exact_top_k(corpus.where("vec_id % 9 = 0"), corpus, 7, tile_rows=12)
        assert sorted(collect_rows(result)) == brute_force_top_k(rows[::9], rows, 7)

    def test_edge_case_vectors(self, spark):
        rows = [
            (-1, [0.1, 0.7, 5.0]),
            (2, [0.3]),
            (3, []),
            (4, [0.0, 0.0]),
            (5, [-0.2, 0.9]),
        ]
        corpus = table(spark, [*rows, *INVALID_VECTORS, (None, [9.0])])
        assert sorted(
            collect_rows(exact_top_k(corpus, corpus, 10))
        ) == brute_force_top_k(rows, rows, 10)

    def test_integer_scores_are_exact_beyond_double_precision_and_saturate(self, spark):
        rows = [(0, [2**31, 1]), (1, [2**31, 1]), (2, [2**31, 2]), (3, [2**62, 0])]
        result = exact_top_k(
            table(spark, rows[:1], "bigint"), table(spark, rows, "bigint"), 3
        )
        assert [row[2:] for row in sorted(collect_rows(result))] == [
            (3, 2**63 - 1),
            (2, 2**62 + 2),
            (1, 2**62 + 1),
        ]


class TestCurveSearch:
    @pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
    def test_hilbert_curve_visits_every_cell_in_unit_steps(self, axes, bits):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        index = hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        assert (
            np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1
        ).all()

    def test_job_recall_and_scores(self, spark, supplied):
        embeddings = pq.read_table(f"{supplied('sf0.1')}/embeddings.parquet")
        rows = collect_rows(embeddings.select(["vec_id", "embedding"]))
        expected = brute_force_top_k(
            [row for row in rows if row[0] % 20 == 0], rows, 20
        )
        actual = sorted(collect_rows(jobs.nearest_embeddings(spark, supplied("sf0.1"))))
        assert [row[:2] for row in actual] == [row[:2] for row in expected]
        assert recall(actual, expected) >= 0.9
        scores = {row[::2]: row[3] for row in expected}
        assert all(scores.get(row[::2], row[3]) == row[3] for row in actual)

    def test_clustered_vectors_with_varied_norms_and_many_duplicates(self, spark):
        rng = np.random.default_rng(0)
        points = rng.normal(size=(60, 12))[rng.integers(60, size=6000)]
        points = (points + 0.1 * rng.normal(size=points.shape)) * rng.uniform(
            1, 1.5, (6000, 1)
        )
        points[::3] = points[0] * 2
        rows = list(enumerate(points.tolist()))
        corpus = table(spark, rows)
        actual = collect_rows(
            approximate_top_k(corpus.where("vec_id % 100 = 0"), corpus, 5, curves=4)
        )
        assert recall(actual, brute_force_top_k(rows[::100], rows, 5)) >= 0.9
        assert [row[2] for row in sorted(actual) if row[0] == 5700] == [0, 3, 6, 9, 12]

    def test_small_corpus_with_edge_case_vectors_returns_all_candidates(self, spark):
        rows = [
            (1, [0.1, 0.7, 5.0]),
            (2, [0.3]),
            (3, [-0.2, 0.9]),
            (4, [0.3]),
            (4, [0.3]),
        ]
        corpus = table(
            spark, [*rows, *INVALID_VECTORS, (5, [0.0, 0.0]), (6, []), (None, [9.0])]
        )
        assert sorted(
            collect_rows(approximate_top_k(corpus, corpus, 9))
        ) == brute_force_top_k(rows, rows, 9)

    def test_queries_far_from_corpus_still_return_k_results(self, spark):
        rows = [(-i, [1.0, i / 100]) for i in range(1, 9)]
        queries = [(i, [math.cos(i / 500), math.sin(i / 500)]) for i in range(3000)]
        input_dfs = table(spark, queries), table(spark, rows)
        result = approximate_top_k(*input_dfs, 2, curves=1, recall=0.01)
        assert result.count() == 2 * len(queries)


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_empty_input_or_self_match_returns_no_rows(spark, search):
    single_row_df = table(spark, [(1, [1.0])])
    empty_df = table(spark, [])
    for queries, corpus in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        result = search(queries, corpus, 3)
        assert (result.columns, result.count()) == (
            ["query_id", "rank", "vec_id", "score"],
            0,
        )
