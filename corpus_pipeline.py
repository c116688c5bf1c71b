"""Pipeline that turns raw documents into a shuffled, tokenized training mixture.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All stages but the last return the ``documents`` columns and pass any extra columns through
unchanged, regardless of their names.

Empty input gives empty output, and texts are never truncated. A null or empty text is never treated
as a duplicate and has no tokens. A null source is treated as a separate source, and rows are
deduplicated by id. See each operator's docstring for details.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from skyledger.llm.jobs import get_pseudonym_key, read_corpus_table, tokenize
from skyledger.llm.mixing import mix_sources
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.pseudonyms import pseudonymize
from skyledger.llm.toxicity import drop_toxic, fit_toxicity_model
from skyledger.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled corpus documents."""
    corpus, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity_model(corpus, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. Replacing a spelled-out date may change the text length."""
    n_chars = when(size("pii_kinds") > 0, length("text")).otherwise(col("n_chars"))
    key = get_pseudonym_key(spark)
    return _apply_preserving_schema(
        docs, lambda df: pseudonymize(df, key).withColumn("n_chars", n_chars)
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch that rebalances the sources. Upsampled documents keep their id."""
    return _apply_preserving_schema(docs, mix_sources)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row, adding digests of the token ids and of their decoded bytes."""
    return tokenize(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def _apply_preserving_schema(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator and drop the columns it adds, aliasing extra columns to avoid collisions."""
    aliases = [
        name if name in DOCUMENT_COLUMNS else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
