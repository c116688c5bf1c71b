"""Tests that Poisson resampling meets the target weights with a deterministic global shuffle."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from skyledger.llm import jobs
from skyledger.llm.expressions import uniform
from skyledger.llm.mixing import mix_sources
from tests.support import final_plan, collect_rows, settings


@pytest.fixture(scope="module")
def docs(spark):
    source = "CASE WHEN id < 6000 THEN 'web' WHEN id < 7500 THEN 'books' WHEN id < 7600 THEN '' END"
    return spark.range(8000).selectExpr(
        "id AS doc_id", f"{source} AS source", "id % 5 AS n_chars"
    )


def test_copy_counts_match_inverse_poisson_cdf(docs):
    rates = {"web": 0.5, "books": 2.0, None: 5.0, "": 0.0}
    draws = docs.select(
        "doc_id", "source", uniform(lit(0), col("doc_id").cast("string"))
    )
    expected = []
    for doc_id, source, draw in draws.collect():
        rate, copy_no = rates[source], 0
        while (
            draw := draw - math.exp(-rate) * rate**copy_no / math.factorial(copy_no)
        ) >= 0:
            expected.append((doc_id, copy_no))
            copy_no += 1
    mixed = mix_sources(docs, {"web": 3, "books": 3, None: 2, "absent": 9})
    assert sorted(collect_rows(mixed.select("doc_id", "copy_no"))) == expected


def test_source_proportions_by_size_and_temperature(docs):
    mixed = mix_sources(docs, {"web": 1, "books": 3}, size=col("n_chars"), epochs=2)
    sizes = dict(mixed.groupBy("source").sum("n_chars").collect())
    assert sizes == pytest.approx({"web": 8000, "books": 24_000}, rel=0.05)
    weights = {
        source: count**0.5 for source, count in docs.groupBy("source").count().collect()
    }
    expected = {
        source: 8000 * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    counts = dict(mix_sources(docs).groupBy("source").count().collect())
    assert counts == pytest.approx(expected, rel=0.12)


def test_order_is_shuffled_and_depends_only_on_seed(spark, docs):
    rows = mix_sources(docs).collect()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert mix_sources(docs.repartition(5)).collect() == rows
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert len({row.source for row in rows[:100]}) == 4
    assert mix_sources(docs, seed=1).collect() != rows


def test_upsamples_small_source_at_high_rate(docs):
    two_docs = docs.where("doc_id IN (0, 7000)")
    mixed = mix_sources(two_docs, {"web": 1, "books": 9999}, epochs=50_000).where(
        "source = 'books'"
    )
    copies = sorted(row.copy_no for row in mixed.select("copy_no").collect())
    assert copies == list(range(len(copies))) and len(copies) == pytest.approx(
        99_990, rel=0.02
    )


def test_edge_case_rows(spark):
    schema = "doc_id int, source string, text string, size int, copy_no string, `plan.rate` int"
    rows = [(1, "a", None, None, "old", 1)] * 2 + [
        (None, None, "x" * 10**6, -3, "old", 2)
    ]
    docs = spark.createDataFrame([*rows, (2, "b", "", 0, None, 3)], schema)
    mixed = mix_sources(docs, size=col("size"), epochs=20)
    assert mixed.columns == [*docs.columns, "repetition_rate", "shuffle_key"]
    result = mixed.collect()
    assert {row.repetition_rate for row in result} == {20.0}
    assert {row[:4] for row in result} == {row[:4] for row in docs.collect()}
    assert set(Counter(row.copy_no for row in result if row.doc_id == 1).values()) == {
        2
    }
    assert mix_sources(docs.limit(0)).count() == mix_sources(docs, {}).count() == 0
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, {"a": -1})


def test_job_preserves_document_columns(spark, corpus_dir, documents):
    mixed = jobs.mixed_documents(spark, corpus_dir)
    assert "Python" not in final_plan(mixed)
    rows = mixed.collect()
    assert len(rows) == pytest.approx(len(documents), rel=0.1)
    assert all(row[:5] == tuple(documents[row.doc_id].values()) for row in rows)
