"""Jobs over a directory with the tables ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each job applies one operator, with its production settings, to a whole table.
"""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, crc32, lit, sha2, size, to_json

from skyledger.llm import bpe
from skyledger.llm.curve_search import approximate_top_k
from skyledger.llm.exact_search import exact_top_k
from skyledger.llm.html_text import extract_main_text, fit_block_classifier
from skyledger.llm.language import fit_language_model, identify_languages
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.mixing import mix_sources
from skyledger.llm.near_duplicates import near_duplicate_groups
from skyledger.llm.page_examples import generate_example_pages
from skyledger.llm.pseudonyms import pseudonymize
from skyledger.llm.toxicity import fit_toxicity_model, score_toxicity

PSEUDONYM_KEY_CONF = "spark.skyledger.pseudonym.secret"
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

_DEMO_KEY = "a public key for trial runs"

# DuckDB equivalent of quantized_top_matches.
QUANTIZED_TOP_MATCHES_SQL = """
WITH quantized AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT
    query.vec_id AS query_id,
    row_number() OVER (PARTITION BY query.vec_id ORDER BY product DESC, other.vec_id)::INT AS rank,
    other.vec_id,
    product::BIGINT AS score
FROM quantized AS query
JOIN quantized AS other ON other.vec_id != query.vec_id,
LATERAL (SELECT list_inner_product(query.vector, other.vector) AS product)
WHERE query.vec_id % 50 = 0
QUALIFY rank <= 5
"""

_log = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. If unset, warn and use the insecure demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        _log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return key or _DEMO_KEY


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, and report the count and kinds of PII replaced."""
    docs = pseudonymize(
        read_corpus_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return docs.select(
        "doc_id", "text", size("pii_kinds").alias("n_replaced"), "pii_kinds"
    )


def quantized_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 matches of every 50th embedding, with components quantized to 1/256 steps."""
    # NaN and infinities cannot be floored, so they become null, which excludes their vector.
    quantize_expr = "if(abs(x) < double('Infinity'), floor(256 * double(x)), NULL)"
    vectors = read_corpus_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, x -> {quantize_expr}) AS embedding"
    )
    return exact_top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding a third out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    return identify_languages(docs, fit_language_model(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_spans"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding a fifth of the labels out of training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, of=5)
    return score_toxicity(
        docs, fit_toxicity_model(docs, labels.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the known licences that each document matches in full or names in a notice."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text."""
    tree = fit_block_classifier(generate_example_pages(spark))
    return extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), tree
    ).selectExpr(
        "page_id", "url", "main_text AS text", "bigint(length(main_text)) AS n_chars"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours, by inner product, of every 20th embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return approximate_top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its document count."""
    return mix_sources(read_corpus_table(spark, data_dir, "documents"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using 4-word shingles and a similarity threshold of 0.8."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, shingle_words=4).drop("n_rows")


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and their decoded bytes."""
    return tokenize(read_corpus_table(spark, data_dir, "documents")).drop("token_ids")


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each row as ``token_ids`` in the multilingual vocabulary, with verification digests.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    vocabulary_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    vocabulary = bpe.Vocabulary.read(vocabulary_dir / VOCABULARY_FILE)
    token_ids = col("token_ids")
    return bpe.encode(docs.select("doc_id", "text"), vocabulary).select(
        "doc_id",
        size(token_ids).cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json(token_ids), lit("[]")), 256).alias("ids_sha256"),
        sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
        token_ids,
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
