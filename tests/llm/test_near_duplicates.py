"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import jobs, minhash
from skyledger.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.support import collect_rows, settings

SCHEMA = "doc_id bigint, text string"


def shingles(text: str | None, width: int) -> set[tuple]:
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_groups(texts: dict[int, str | None], width: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if left and 9 * len(left & right) >= 4 * (len(left) + len(right)):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingle_sets[i]), min(groups[i]), i == min(groups[i]))
        for i in sorted(shingle_sets)
    ]


def words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def assert_matches_brute_force(spark, texts: list[str | None], **options) -> None:
    texts_by_id = dict(
        zip(random.Random(0).sample(range(-999, 9999), len(texts)), texts)
    )
    groups = near_duplicate_groups(
        spark.createDataFrame(list(texts_by_id.items()), SCHEMA), **options
    )
    assert sorted(collect_rows(groups.drop("n_rows"))) == brute_force_groups(
        texts_by_id, 5
    )


def test_sample_documents_match_brute_force(spark, corpus_dir, documents):
    result = jobs.duplicate_groups(spark, corpus_dir)
    assert result.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    texts = {doc_id: doc["text"] for doc_id, doc in documents.items()}
    assert sorted(collect_rows(result)) == brute_force_groups(texts, 4)


def test_edge_cases_threshold_boundary_and_transitive_chain(spark):
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "one\xa0two",
        "É",
        "é",
        "a " * 9,
    ]
    at_threshold = [
        words("t", 0, 84),
        words("t", 0, 104),
        words("u", 0, 83),
        words("u", 0, 104),
    ]
    chain = [words("c", start, start + 100) for start in range(0, 200, 10)]
    long_texts = [words("l", 0, 60_000), words("l", 0, 59_000), words("l", 0, 30_000)]
    assert_matches_brute_force(spark, edge_cases + at_threshold + chain + long_texts)


def test_finds_pairs_missed_by_star_edges(spark, monkeypatch):
    # Force all documents into one LSH bucket, so its star edges only link the hub document to
    # its own near-duplicates.
    monkeypatch.setattr(
        minhash, "band_keys", lambda signatures, bands: signatures[:, :bands] * 0
    )
    rng = random.Random(1)
    texts = [words("w", 0, 150).split()]
    for _ in range(150):
        edited = list(rng.choice(texts))
        for _ in range(rng.randint(1, 6)):
            edited[rng.randrange(len(edited))] = f"x{rng.randrange(9)}"
        texts.append(edited[: len(edited) - rng.choice([0, 0, 9])])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_brute_force(
            spark, [" ".join(text) for text in texts + texts[:1] * 80]
        )


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_densified_minhash_estimates_jaccard_similarity(size):
    pairs = [
        (words(f"{i}-", 0, size), words(f"{i}-", size // 5, size)) for i in range(60)
    ]
    shingle_sets = (
        minhash.hashed_shingles(pa.array(texts), 1) for texts in zip(*pairs)
    )
    left, right = (minhash.minhash_signatures(sets, 160) for sets in shingle_sets)
    assert left.all() and np.mean(left == right) == pytest.approx(0.8, abs=0.02)


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = words("w", 0, 60)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (7, None),
        (8, None),
        (None, text),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS id", "2 AS kept")
    assert collect_rows(drop_near_duplicates(docs).orderBy("doc_id")) == [
        (None, text, 1, 2),
        (3, f"{text} more", 1, 2),
        (7, None, 1, 2),
        (8, None, 1, 2),
    ]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
