"""Size-limited, class-balanced sampling of labelled rows for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from skyledger.llm.expressions import nested_literal, uniform


def balanced_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample at most ``max_rows`` rows with a non-null ``label``, based on a hash of their ``id``.

    Each label gets an equal quota, and any quota a rare label leaves unused is redistributed to the
    others. If there are more than ``max_rows`` labels, only the most frequent are used.
    """
    labelled_df = df.where("label IS NOT NULL")
    label = col("label").cast("string").alias("label")
    counts = (
        labelled_df.groupBy(label)
        .count()
        .orderBy(desc("count"), "label")
        .take(max_rows)
    )
    fractions, remaining = {}, max_rows
    while counts:
        quota = remaining / len(counts)
        label_value, count = counts.pop()
        fractions[label_value] = min(1.0, quota / count)
        remaining -= min(count, quota)
    sample_key = (
        uniform(col("id"), lit(seed))
        / nested_literal(fractions, "map<string,double>")[label]
    )
    return (
        labelled_df.where(sample_key < 1)
        .orderBy(sample_key, *df.columns)
        .limit(max_rows)
    )
