"""Mix sources to target weights by Poisson resampling, using only native Spark expressions."""

import math
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    to_json,
    try_divide,
    when,
)

from skyledger.llm.expressions import nested_literal, let, uniform
from skyledger.operators.joins import shuffle_partitions, skew_join
from skyledger.workspace import materialize, materialize_with_metric

# Copies are exploded in chunks of at most this size, so heavily repeated rows can be repartitioned.
_COPIES_PER_ROW = 1024


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    id_column: str = "doc_id",
    source: str = "source",
    *,
    size: Column | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample rows so that each source's expected share matches its weight.

    Each row's copy count is Poisson distributed, derived from the hash of its id, with its source's
    repetition rate as the mean. Shares are measured by row count or by the sum of ``size``, and the
    expected total is ``epochs`` times the input. Sources missing from ``weights`` are dropped.
    Without ``weights``, a source's weight is its size to the power of 1 / ``temperature``.

    All columns are preserved, and ``repetition_rate``, ``copy_no`` (zero-based) and ``shuffle_key``
    are added or overwritten. The result is globally sorted by that random key. A null source is
    treated as a separate source, and a null or negative size counts as 0. A zero-size source has a
    rate of ``epochs`` if it has a weight. Rows with the same id get the same copy count, and rows
    with a null id are hashed by content. Text is never parsed, so any text is accepted.
    """
    if weights is not None and not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError("Weights must be finite and not negative")
    key_col, plan_col, count_col, offset_col = (
        f"mix_{uuid.uuid4().hex}" for _ in range(4)
    )
    keyed_df = docs.withColumn(key_col, _source_key(col(source)))
    row_size = lit(1.0) if size is None else greatest(size.cast("double"), lit(0.0))
    source_sizes = keyed_df.groupBy(col(key_col).alias("source")).agg(
        F.sum(row_size).alias("size")
    )
    rates = _compute_sampling_rates(
        materialize(source_sizes), weights, temperature, epochs
    )
    plans, max_rate = materialize_with_metric(
        _build_cdf_tables(rates), "max(plan.rate)"
    )

    row_json = to_json(
        struct(*(f"`{name.replace('`', '``')}`" for name in docs.columns))
    )
    row_key = coalesce(col(id_column).cast("string"), row_json)
    chunks_df = (
        skew_join(keyed_df, plans.toDF(key_col, plan_col), key_col)
        .withColumn(count_col, _inverse_cdf(col(plan_col), uniform(lit(seed), row_key)))
        .withColumn(
            offset_col,
            explode(_exclusive_sequence(lit(0), col(count_col), _COPIES_PER_ROW)),
        )
    )
    if (max_rate or 0) > _COPIES_PER_ROW:
        is_high_rate = col(plan_col).rate > _COPIES_PER_ROW
        repartitioned_df = chunks_df.where(is_high_rate).repartition(
            shuffle_partitions(docs), row_key, offset_col
        )
        chunks_df = chunks_df.where(~is_high_rate).union(repartitioned_df)
    chunk_end = least(col(offset_col) + _COPIES_PER_ROW, col(count_col))
    copies_df = chunks_df.withColumn(
        offset_col, explode(_exclusive_sequence(col(offset_col), chunk_end, 1))
    )
    output_columns = {
        "repetition_rate": col(plan_col).rate,
        "copy_no": col(offset_col),
        "shuffle_key": uniform(lit(seed), row_key, col(offset_col)),
    }
    return _sort_by_key(
        copies_df.withColumns(output_columns).drop(
            key_col, plan_col, count_col, offset_col
        )
    )


def _source_key(source: Column) -> Column:
    """Encode the source as a non-null string join key, so that null sources also match."""
    return coalesce(concat(lit("="), source.cast("string")), lit(""))


def _compute_sampling_rates(
    source_sizes: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    """Return ``rate``, the mean number of copies per row, for each weighted ``source``."""
    if weights is None:
        weighted_df = source_sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [
            {"name": name, "weight": weight}
            for name, weight in weights.items()
            if weight
        ]
        weights_df = source_sizes.sparkSession.range(1).select(
            inline(
                nested_literal(weight_rows, "array<struct<name:string,weight:double>>")
            )
        )
        weighted_df = source_sizes.join(
            weights_df, col("source") == _source_key(col("name"))
        )
    (total_size,) = source_sizes.agg(F.sum("size")).first()
    (total_weight,) = weighted_df.where("size > 0").agg(F.sum("weight")).first()
    size_per_weight = total_size / total_weight if total_weight else 0.0
    rate_per_epoch = coalesce(
        try_divide(col("weight") * size_per_weight, col("size")), lit(1.0)
    )
    return weighted_df.select("source", (epochs * rate_per_epoch).alias("rate")).where(
        "rate > 0"
    )


def _build_cdf_tables(rates: DataFrame) -> DataFrame:
    """Build a ``plan`` per ``source``: the ``rate`` and its Poisson CDF from count ``least`` up.

    The table covers nine standard deviations on each side of the mean, which a 53-bit uniform draw
    never exceeds. It is computed from log ratios of consecutive terms, so large rates don't overflow.
    """
    half_width = "9 * sqrt(rate) + 12"
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("copies")
    return (
        rates.selectExpr(
            "*",
            f"explode(sequence(greatest(floor(rate - ({half_width})), 0), ceil(rate + {half_width})))"
            " AS copies",
        )
        .withColumn(
            "term",
            exp(F.sum(expr("ln(rate / greatest(copies, 1))")).over(cumulative_window)),
        )
        .withColumn(
            "reached",
            F.sum("term").over(cumulative_window) / F.sum("term").over(source_window),
        )
        .groupBy("source")
        .agg(
            struct(
                F.max("rate").alias("rate"),
                F.min("copies").alias("least"),
                sort_array(collect_list("reached")).alias("cumulative"),
            ).alias("plan")
        )
    )


def _inverse_cdf(plan: Column, uniform_draw: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds ``uniform_draw``."""
    return plan.least + let(
        uniform_draw, lambda u: F.size(F.filter(plan.cumulative, lambda p: p <= u))
    )


def _exclusive_sequence(start: Column, end: Column, step: int) -> Column:
    return when(start < end, sequence(start.cast("bigint"), end - 1, lit(step)))


def _sort_by_key(df: DataFrame) -> DataFrame:
    """Sort globally by ``shuffle_key``.

    The keys are uniform, so equal-width range partitions are balanced without a sampling pass.
    """
    num_partitions = shuffle_partitions(df)
    partition_id = (col("shuffle_key") * num_partitions).cast("int")
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
