"""Test that byte-level BPE produces the same token IDs as tiktoken and decodes them losslessly."""

import itertools
import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from skyledger.llm import bpe, jobs
from skyledger.llm.bpe_words import SPLIT_PATTERN, build_char_class_table, pretokenize
from tests.support import final_plan, collect_rows

CHARACTER_KINDS = build_char_class_table()
RNG = random.Random(1)
# Synthetic inputs: edge cases for the split pattern, and words far longer than a chunk.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's  they'll 'S ''d we've\r\n\r\n  x \t\n",
    "a b  c\x1c\x1d d\x85e \x00\x7f",
    "<|endoftext|> 12345678901234567890 ½²",
    "日本語のテキスト Привет, мир! 🙂👩‍👩‍👧 é \U00031350's",
    "aaaaaaa",
    "a" * 20_001,
    " " * 3000 + "x" + "-" * 999,
    "語言" * 700,
    "".join(RNG.choices("etaoinsh", k=30_000)),
    "".join(chr(RNG.choice([32, 39, 115, RNG.randrange(0xD800)])) for _ in range(5000)),
    "many short words " * 20_000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(Path(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE))


def build_tiktoken_encoder(vocabulary: bpe.Vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def build_vocabulary(*extra_tokens: bytes) -> bpe.Vocabulary:
    tokens = [*(bytes([byte]) for byte in range(256)), *extra_tokens]
    return bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    texts = EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[3:5]
    encoded = bpe.encode(
        spark.createDataFrame(enumerate(texts), "no int, text string"), vocabulary
    )
    decoded = encoded.withColumn("bytes", bpe.decode(col("token_ids"), vocabulary))
    reference_encode = build_tiktoken_encoder(vocabulary)
    assert sorted(collect_rows(decoded.drop("text"))) == [
        (i, reference_encode(text or ""), (text or "").encode())
        for i, text in enumerate(texts)
    ]


def test_document_token_digests_match_tiktoken(
    spark, vocabulary, corpus_dir, documents
):
    def build_expected_row(doc: dict, token_ids: list[int]) -> tuple:
        digests = (
            sha256(text.encode())
            for text in (",".join(map(str, token_ids)), doc["text"])
        )
        return (
            doc["doc_id"],
            len(token_ids),
            *(digest.hexdigest() for digest in digests),
        )

    reference_encode = build_tiktoken_encoder(vocabulary)
    expected = sorted(
        build_expected_row(doc, reference_encode(doc["text"]))
        for doc in documents.values()
    )
    result = jobs.document_token_digests(spark, corpus_dir)
    assert result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(collect_rows(result)) == expected


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text(st.sampled_from("'' \n\xa0strevmld1é!") | st.characters(codec="utf-8"))
    )
)
def test_pretokenize_matches_split_pattern(texts):
    expected = [
        [word.encode() for word in regex.findall(SPLIT_PATTERN, text)] for text in texts
    ]
    assert (
        pretokenize(pa.array(texts, pa.string()), CHARACTER_KINDS).to_pylist()
        == expected
    )


def test_rare_and_common_words_match_tiktoken(spark, vocabulary, documents):
    texts = [doc["text"] for doc in documents.values()][:100]
    docs = spark.createDataFrame(enumerate(texts), "no int, text string")
    encoded = bpe.encode(docs, vocabulary, common_words=50, sample_docs=10).drop("text")
    assert sorted(collect_rows(encoded)) == [
        *enumerate(map(build_tiktoken_encoder(vocabulary), texts))
    ]


def test_merges_propagate_across_chunk_boundary(spark):
    # The rightmost pairs merge first, so the last letter determines how all earlier ones pair up.
    letters = "".join(
        a + b for a, b in itertools.combinations("ABCDEFGHIJKL", 2)
    ).encode()
    pairs = dict.fromkeys(letters[i : i + 2] for i in reversed(range(len(letters) - 1)))
    vocabulary = build_vocabulary(*pairs)
    texts = [
        letters[:size].decode().rjust(width, "x")
        for size in (16, 50, 99)
        for width in (129, 130)
    ]
    encoded = bpe.encode(
        spark.createDataFrame(enumerate(texts), "no int, text string"), vocabulary
    )
    expected = [*enumerate(map(build_tiktoken_encoder(vocabulary), texts))]
    assert sorted(collect_rows(encoded.drop("text"))) == expected


def test_encode_preserves_other_columns_without_shuffle(spark):
    schema = "token_ids string, text string, row int, `a.b` array<int>, words string"
    docs = spark.createDataFrame([("old", "aab", None, [1], "w")] * 2, schema)
    encoded = bpe.encode(docs, build_vocabulary(b"ab"))
    assert encoded.columns == docs.columns
    assert collect_rows(encoded) == [([97, 256], "aab", None, [1], "w")] * 2
    plan = final_plan(encoded)
    assert "Exchange" not in plan and plan.count("look_up") == 1 and len(plan) < 100_000
    assert bpe.encode(docs.limit(0), build_vocabulary()).count() == 0


def test_decode_skips_unknown_ids_and_preserves_partial_utf8(spark):
    ids_df = spark.createDataFrame(
        [([195, -1, None, 999, 256],), (None,)], "ids array<int>"
    )
    decoded = ids_df.select(
        bpe.decode(col("ids"), build_vocabulary(b"ab")).alias("bytes")
    )
    assert collect_rows(decoded) == [(b"\xc3ab",), (None,)]


def test_vocabulary_rejects_incomplete_byte_coverage():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary({b"a": 0})
