"""Tests for each stage of the corpus pipeline, including edge-case and empty corpora."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from skyledger.llm import __main__ as command_line
from skyledger.llm.jobs import read_corpus_table
from skyledger.workspace import materialize
from tests.llm.test_near_duplicates import brute_force_groups
from tests.support import collect_rows


def test_all_stages_on_sample_corpus(spark, corpus_dir, documents):
    stage_dfs = [read_corpus_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    non_toxic, deduped, pseudonymized, mixed, tokenized = (
        df.collect() for df in stage_dfs[1:]
    )

    toxic = dict(
        collect_rows(
            read_corpus_table(spark, corpus_dir, "labels").select("doc_id", "toxic")
        )
    )
    texts = {row.doc_id: row.text for row in non_toxic}
    misclassified = [
        doc_id for doc_id, label in toxic.items() if (doc_id in texts) == bool(label)
    ]
    assert len(misclassified) <= len(toxic) / 100
    assert sorted(row.doc_id for row in deduped) == [
        r[0] for r in brute_force_groups(texts, 5) if r[3]
    ]
    assert len(pseudonymized) == len(deduped) and all(
        row.n_chars == len(row.text) for row in pseudonymized
    )
    assert all(
        row.text != texts[row.doc_id] for row in pseudonymized if "@" in row.text
    )
    assert set(mixed) < set(pseudonymized) and len(set(mixed)) < len(mixed)
    assert sorted((row.doc_id, row.decoded_sha256) for row in tokenized) == sorted(
        (row.doc_id, sha256(row.text.encode()).hexdigest()) for row in mixed
    )


@pytest.mark.parametrize("copies", [0, 8])
def test_edge_case_and_empty_corpora(spark, corpus_dir, tmp_path, copies):
    # Synthetic texts. The last ID and all other columns are null.
    texts = [None, "", "the same words", "a very long text " * 30_000] * copies
    ids = [*range(len(texts) - 2), 0, None][: len(texts)]
    for name, rows in {"documents": zip(ids, texts), "labels": []}.items():
        schema = pq.read_schema(f"{corpus_dir}/{name}.parquet")
        for conflicting_col in (
            "id",
            "kept",
            "pii_kinds",
            "copy_no",
            "token_ids",
            "label",
        ):
            schema = schema.append(pa.field(conflicting_col, pa.string()))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, tmp_path / f"{name}.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(result) == bool(copies)
    assert {row.doc_id for row in result if row.n_tokens} <= {0, 2, 3, None}
    digests = {sha256((text or "").encode()).hexdigest() for text in texts}
    assert {row.decoded_sha256 for row in result} <= digests


def test_extra_columns_pass_through_regardless_of_name(spark, corpus_dir):
    extra_cols = [
        "id",
        "toxicity",
        "kept",
        "pii_kinds",
        "copy_no",
        "shuffle_key",
        "_5",
        "a.b",
    ]
    docs = read_corpus_table(spark, corpus_dir, "documents").where("doc_id < 30")
    docs = docs.select("*", *(lit(name).alias(name) for name in extra_cols))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, corpus_dir)
        assert result.dtypes == docs.dtypes
        assert {row[5:] for row in result.collect()} == {tuple(extra_cols)}


def test_cli_writes_job_output(spark, corpus_dir, documents, output_dir, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["document_licenses", corpus_dir, output_dir])
    assert pq.read_table(output_dir).num_rows == len(documents)
