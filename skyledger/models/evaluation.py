"""Evaluate a model against a simple baseline on held-out data."""

import logging

from pyspark.sql import DataFrame

from skyledger.sinks.tables import replace_table

SEED = 17

_log = logging.getLogger(__name__)


def assign_split_role(df: DataFrame, label_col: str, seq_col: str) -> DataFrame:
    """Add ``role``: ``imputed`` if the label is null, else an 80/20 ``train``/``test`` split."""
    return df.selectExpr(
        "*",
        f"""CASE WHEN {label_col} IS NULL THEN 'imputed'
                 WHEN {seq_col} % 5 = 0 THEN 'test'
                 ELSE 'train' END AS role""",
    )


def report_evaluation(
    held_out: DataFrame, metric: str, model: str, baseline: str, folder: str
) -> None:
    """Average the ``model`` and ``baseline`` SQL score expressions over the held-out rows.

    The result is logged and written to ``<folder>/evaluation``.
    """
    scores = held_out.selectExpr(
        f"'{metric}' AS metric",
        "count(*) AS held_out_rows",
        f"avg(double({model})) AS model",
        f"avg(double({baseline})) AS baseline",
    )
    _log.info(
        "%s: %s", folder, replace_table(scores, f"{folder}/evaluation").first().asDict()
    )
