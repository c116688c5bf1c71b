"""Boilerplate removal using shallow text features (Kohlschütter, Fankhauser, Nejdl, 2010).

Each page is parsed into a flat list of text blocks. A decision tree classifies each block by its
word count and link density, those of its two neighbours, and features of the surrounding markup.
Only parsing runs in Python; feature assembly, prediction and concatenation are Spark expressions.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    contains,
    format_string,
    get,
    lit,
    posexplode,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from skyledger.functions.evaluation import with_pushdown_barrier
from skyledger.llm.decision_tree import Tree, tree_to_column, fit_tree
from skyledger.llm.expressions import clean_text
from skyledger.llm.html_blocks import BLOCK_SCHEMA, BLOCK_FLAGS, page_blocks
from skyledger.llm.words import slice_by_bytes


def fit_block_classifier(
    labelled_pages: DataFrame,
    *,
    max_blocks: int = 50_000,
    depth: int = 10,
    leaf_cost: float = 0.001,
) -> Tree:
    """Train the tree on at most ``max_blocks`` blocks from pages with ``html`` and ``main_text``.

    A block is labelled positive if its text occurs in the main text. ``leaf_cost`` is the pruning
    penalty: the fraction of training blocks whose classification each additional leaf must correct.
    With no training blocks, the tree keeps every block.
    """
    blocks, block_index = col("blocks"), col("no")
    features = _block_features(blocks, block_index)
    padded_text, padded_block = (
        format_string(" %s ", name) for name in ("text", "block.text")
    )
    training_table = (
        labelled_pages.select(
            clean_text("main_text").alias("text"), _blocks("html").alias("blocks")
        )
        .select("*", posexplode(blocks).alias("no", "block"))
        .select(
            contains(padded_text, padded_block).alias("label"),
            array(*(value.cast("double") for value in features.values())).alias(
                "features"
            ),
            xxhash64("block", block_index, size(blocks)).alias("draw"),
        )
        .orderBy("draw", "features", "label")
        .limit(max_blocks)
        .toArrow()
    )
    samples = np.array(training_table["features"].to_pylist()).reshape(
        -1, len(features)
    )
    return fit_tree(
        samples,
        training_table["label"].to_numpy(),
        list(features),
        depth,
        leaf_cost * len(samples),
    )


def extract_main_text(pages: DataFrame, tree: Tree, html: str = "html") -> DataFrame:
    """Add ``main_text``: the blocks that ``tree`` keeps, space-separated in document order.

    Character references are decoded, and whitespace within a block is collapsed to one space. Pages
    are never truncated, and malformed markup is tolerated. A null or empty page, or one with no
    article, yields an empty string. All rows are preserved, including duplicates. An existing
    ``main_text`` column is overwritten.
    """
    blocks = col("main_text")
    content_blocks = F.filter(
        blocks, lambda _, index: tree_to_column(tree, _block_features(blocks, index))
    )
    parsed_pages = pages.withColumn("main_text", _blocks(html))
    return parsed_pages.withColumn("main_text", array_join(content_blocks.text, " "))


def _blocks(html_column: str) -> Column:
    spark_type = DataType.fromDDL(f"array<{BLOCK_SCHEMA}>")
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def text_blocks(pages: pa.Array) -> pa.Array:
        parsed_batches = (
            map(page_blocks, pages[batch_slice].to_pylist())
            for batch_slice in slice_by_bytes(pages)
        )
        return pa.concat_arrays(
            [pa.array(list(batch), arrow_type) for batch in parsed_batches]
        )

    return with_pushdown_barrier(text_blocks(clean_text(html_column)))


def _block_features(blocks: Column, index: Column) -> dict[str, Column]:
    """Return a block's feature columns. A missing neighbour has 0 words and a link density of 1."""
    features = {
        name: blocks[index][name] for name in ("words", "link_density", *BLOCK_FLAGS)
    }
    for prefix, offset in (("previous", -1), ("next", 1)):
        neighbour = get(blocks, index + offset)
        features[f"{prefix}_words"] = coalesce(neighbour.words, lit(0))
        features[f"{prefix}_link_density"] = coalesce(neighbour.link_density, lit(1.0))
    return features
