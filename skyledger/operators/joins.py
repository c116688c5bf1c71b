"""Join operators that handle skewed join keys."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from skyledger.workspace import materialize_with_metric

JoinKeys = str | Sequence[str]

# Target number of narrow rows (e.g. tickets) for a task to sort or aggregate in memory.
ROWS_PER_TASK = 500_000
# Target number of left rows per block; each block is joined with all right rows for its key.
BLOCK_ROWS = 500
# Sample fraction and minimum sample count for hot key detection. A non-skewed key is unlikely to
# reach the minimum by chance.
_SAMPLE_FRACTION = 0.005
_MIN_HOT_KEY_SAMPLES = 5
# Number of most frequent sampled keys to inspect. More are inspected for large partition counts.
_MAX_SAMPLED_KEYS = 4096
# A key is hot if it exceeds this fraction of a shuffle partition. Also the target salt bucket size.
_SALT_BUCKET_PARTITION_FRACTION = 0.25


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    partitions: int | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that lets AQE split skewed partitions.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly
    from a shuffle and nothing downstream relies on the join's partitioning. The most common pattern
    here, joining facts to aggregates grouped by the same key, violates the first condition and
    would leave the hot key in one task. Joining on an expression equivalent to the key satisfies
    both. No join hints are used: Spark broadcasts a side only if it is below the session's
    broadcast threshold.

    If ``partitions`` is set, AQE neither coalesces nor splits them, so hot keys must be salted.
    """
    keys = _as_key_list(on)
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{_opaque_copy_sql(key)} = {_opaque_copy_sql(right_keys[key])}" for key in keys
    )
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    if how in ("inner", "semi"):
        left = left.where(keys_not_null)
    right = right.where(keys_not_null).withColumnsRenamed(right_keys)
    if partitions:
        left = left.repartition(
            partitions, *(expr(_opaque_copy_sql(key)) for key in keys)
        )
        right = right.repartition(
            partitions, *(expr(_opaque_copy_sql(right_keys[key])) for key in keys)
        )
    return left.join(right, expr(join_condition), how).drop(*right_keys.values())


def _as_key_list(on: JoinKeys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _opaque_copy_sql(column: str) -> str:
    return f"CASE WHEN {column} IS NOT NULL THEN {column} END"


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    *,
    spread_by: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Perform a :func:`skew_join` on very large tables, salting hot keys before the shuffle.

    This doesn't depend on the session's skew thresholds. A hot key's fact rows are salted by their
    partition ID and the ``spread_by`` column, and its lookup rows are replicated for every salt.
    Hot keys are detected in a sample of ``facts``, or of ``probe``, a table with the same hot keys
    that is cheaper to scan. The sample affects only partitioning, never the result.
    It also sets the shuffle partition count, so larger inputs get more tasks, not larger ones.
    """
    keys = _as_key_list(on)
    if facts.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"The keys {keys} must have the same types on both sides, to hash alike"
        )
    if will_be_broadcast(lookup):
        return skew_join(facts, lookup, keys, how)
    salt_buckets, num_tasks = _estimate_skew(facts if probe is None else probe, keys)
    is_large = num_tasks > facts.sparkSession.sparkContext.defaultParallelism
    partitions = max(num_tasks, shuffle_partitions(facts)) if is_large else None
    if salt_buckets is None:
        return skew_join(facts, lookup, keys, how, partitions)
    salted_facts = facts.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), spread_by), salt_buckets)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salt_buckets - 1))
    )
    return skew_join(
        salted_facts, replicated_lookup, [*keys, "_salt"], how, partitions
    ).drop("_salt")


def salt_buckets_per_key(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's number of salt buckets, or None if no key is hot.

    Key frequencies are estimated from a sample. Hot keys get buckets in proportion to their share
    of rows, rounded up to a power of two; all other keys get 1. At most a few keys per shuffle
    partition can be hot.
    """
    return _estimate_skew(rows, keys)[0]


def _estimate_skew(rows: DataFrame, keys: Sequence[str]) -> tuple[Column | None, int]:
    """Estimate :func:`salt_buckets_per_key` and :func:`task_count` from a single sample."""
    key_hash = xxhash64(*keys)
    total_buckets = math.ceil(
        shuffle_partitions(rows) / _SALT_BUCKET_PARTITION_FRACTION
    )
    key_counts = (
        rows.sample(_SAMPLE_FRACTION, seed=0)
        .select(key_hash.alias("key"))
        .rollup("key")
        .count()
    )
    sorted_counts = key_counts.orderBy(desc("count"), asc_nulls_first("key"))
    top_keys = sorted_counts.take(max(total_buckets, _MAX_SAMPLED_KEYS) + 1)
    # The first row is the rollup's grand total.
    sample_size = top_keys[0]["count"] if top_keys else 0
    num_tasks = task_count(rows, sample_size / _SAMPLE_FRACTION)
    total_buckets = max(total_buckets, num_tasks / _SALT_BUCKET_PARTITION_FRACTION)
    hot_keys_by_bucket_count = defaultdict(list)
    for hash_value, count in top_keys[1:]:
        required_buckets = total_buckets * count / sample_size
        if required_buckets > 1 and count >= _MIN_HOT_KEY_SAMPLES:
            hot_keys_by_bucket_count[
                2 ** math.ceil(math.log2(required_buckets))
            ].append(hash_value)
    if not hot_keys_by_bucket_count:
        return None, num_tasks
    bucket_exprs = (
        when(key_hash.isin(hot_keys), buckets)
        for buckets, hot_keys in hot_keys_by_bucket_count.items()
    )
    return coalesce(*bucket_exprs, lit(1)), num_tasks


def task_count(rows: DataFrame, row_count: float | None = None) -> int:
    """Return a partition count with about ROWS_PER_TASK rows per task and at least a task per core.

    The session's shuffle partition count doesn't scale with the input, and AQE coalesces partitions
    by compressed size, which is a poor proxy for memory usage. Triggers a count unless
    ``row_count`` is given.
    """
    row_count = rows.count() if row_count is None else row_count
    return max(
        math.ceil(row_count / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, before AQE coalescing."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` (the total file size for a scan)."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def with_suffix(rows: DataFrame, suffix: str, exclude: Sequence[str] = ()) -> DataFrame:
    """Rename columns to ``<name>_<suffix>`` to disambiguate the two sides of a self-join."""
    return rows.toDF(
        *(name if name in exclude else f"{name}_{suffix}" for name in rows.columns)
    )


def blocked_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: str,
    min_partitions: int = 1,
) -> DataFrame:
    """Perform an inner equi-join on many-to-many keys.

    These joins have small inputs but a large output, which AQE doesn't detect. Each key is
    therefore salted according to its row count: its left rows are split into blocks of about
    BLOCK_ROWS by the hash of ``spread_by``, and its right rows are replicated to every block.
    """
    block_counts = left.groupBy(*on).agg(
        expr(f"ceil(count(*) / {BLOCK_ROWS}) AS _blocks")
    )
    hot_keys, hot_key_count = materialize_with_metric(block_counts.where("_blocks > 1"))
    if hot_key_count:
        left = skew_join(left, hot_keys, on, "left").selectExpr(
            *left.columns,
            f"pmod(xxhash64({spread_by}), coalesce(_blocks, 1)) AS _block",
        )
        right = skew_join(right, hot_keys, on, "left").selectExpr(
            *right.columns, "explode(sequence(0, coalesce(_blocks, 1) - 1)) AS _block"
        )
        on = [*on, "_block"]
    # An explicit partition count stops AQE from coalescing the small inputs into a few tasks.
    partitions = max(min_partitions, shuffle_partitions(left))
    left, right = (side.repartition(partitions, *on) for side in (left, right))
    return left.join(right, list(on)).drop("_block")


def match_on_signature(
    rows: DataFrame, signature_col: str, id_col: str, min_partitions: int = 1
) -> DataFrame:
    """Generate candidate pairs for a similarity join by self-joining on ``signature_col``.

    Columns are suffixed ``_a`` for the row with the smaller ``id_col`` and ``_b`` for the other.
    """
    side_a, side_b = (with_suffix(rows, side, [signature_col]) for side in "ab")
    pairs = blocked_join(side_a, side_b, [signature_col], f"{id_col}_a", min_partitions)
    return pairs.where(f"{id_col}_a < {id_col}_b")
