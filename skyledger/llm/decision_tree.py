"""A small binary decision tree classifier, trained in NumPy and evaluated as a Spark expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    """An internal node: rows with ``feature <= threshold`` go to ``low``, the rest to ``high``."""

    feature: str
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def fit_tree(
    samples: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    max_depth: int,
    leaf_cost: float,
) -> Tree:
    """Fit a tree by Gini impurity and prune it, at a penalty of ``leaf_cost`` errors per leaf."""

    def build_subtree(
        samples: np.ndarray, labels: np.ndarray, remaining_depth: int
    ) -> tuple[Tree, float]:
        majority_label = bool(2 * labels.sum() >= len(labels))
        leaf_candidate = majority_label, (labels != majority_label).sum() + leaf_cost
        best_split = (
            _find_best_split(samples, labels)
            if remaining_depth and leaf_candidate[1] > 2 * leaf_cost
            else None
        )
        if best_split is None:
            return leaf_candidate
        feature_index, threshold = best_split
        is_low = samples[:, feature_index] <= threshold
        low, low_cost = build_subtree(
            samples[is_low], labels[is_low], remaining_depth - 1
        )
        high, high_cost = build_subtree(
            samples[~is_low], labels[~is_low], remaining_depth - 1
        )
        split_candidate = (
            Split(feature_names[feature_index], threshold, low, high),
            low_cost + high_cost,
        )
        return min(leaf_candidate, split_candidate, key=lambda candidate: candidate[1])

    return build_subtree(samples, labels, max_depth)[0]


def tree_to_column(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction as nested CASE expressions."""
    if not isinstance(tree, Split):
        return lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return when(is_low, tree_to_column(tree.low, features)).otherwise(
        tree_to_column(tree.high, features)
    )


def _find_best_split(
    samples: np.ndarray, labels: np.ndarray
) -> tuple[int, float] | None:
    order = np.argsort(samples, axis=0, kind="stable")
    sorted_values = np.take_along_axis(samples, order, 0)
    n_low = np.arange(1, len(samples))[:, None]
    n_pos_low = labels[order].cumsum(axis=0)[:-1]
    n_high = len(samples) - n_low
    n_pos_high = labels.sum() - n_pos_low
    impurity = n_pos_low * (1 - n_pos_low / n_low) + n_pos_high * (
        1 - n_pos_high / n_high
    )
    impurity[sorted_values[1:] == sorted_values[:-1]] = np.inf
    if np.isinf(impurity).all():
        return None
    split_index, feature_index = np.unravel_index(impurity.argmin(), impurity.shape)
    return int(feature_index), float(
        sorted_values[split_index : split_index + 2, feature_index].mean()
    )
