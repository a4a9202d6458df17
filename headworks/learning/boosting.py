"""Gradient-boosted trees, an alternative to the linear learner for the demand, water-use and drought models.

Training uses MLlib for small tables and :mod:`headworks.learning.histograms` for large ones. The fitted trees are
evaluated as a Column expression, so, like a linear model, they can be used inside a recursive forecast and looked up
per group.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)

from headworks.learning.estimators import fit_regressor
from headworks.learning.grouped import GroupModels
from headworks.learning.histograms import Forest, HistogramBoosting
from headworks.operators.sampling import SEED
from headworks.session import run_concurrently, materialize

LINEAR, TREES = LEARNERS = ("linear", "trees")

# Each group requires a separate distributed fit.
MAX_GROUPS = 500
MAX_UNPACKED_ROWS = 200_000
_ROWS_PER_TASK = 1_000_000
_DEPTH = 3
_SETTINGS = {
    "maxIter": 12,
    "maxDepth": _DEPTH,
    "stepSize": 0.3,
    "minInstancesPerNode": 10,
    "seed": SEED,
}
_NODE = "struct<feature: int, threshold: double, left: int, right: int, value: double>"


def uses_trees(learner: str) -> bool:
    if learner not in LEARNERS:
        raise ValueError(
            f"The learner must be one of {', '.join(LEARNERS)}, not {learner}"
        )
    return learner == TREES


def _flatten_tree(root, weight: float) -> list[dict]:
    nodes, queue = [], [root]
    for index, node in enumerate(queue):
        if node.numDescendants():
            split = {
                "feature": node.split().featureIndex(),
                "threshold": node.split().threshold(),
            }
            nodes.append({**split, "left": len(queue), "right": len(queue) + 1})
            queue += [node.leftChild(), node.rightChild()]
        else:
            nodes.append({"right": index, "value": weight * node.prediction()})
    return nodes


def fit_forest(
    stored: DataFrame,
    features: Sequence[str],
    label: str,
    weight: Column | None = None,
    log_odds: bool = False,
) -> Forest:
    """Fit boosted trees whose summed outputs predict the label or, with ``log_odds``, a binary label's log-odds."""
    # Boosting makes one pass per level of each tree, so coalesce small inputs to limit task overhead.
    train_df = stored.coalesce((row_count := stored.count()) // _ROWS_PER_TASK + 1)
    if row_count > MAX_UNPACKED_ROWS:
        booster = HistogramBoosting(
            *map(
                _SETTINGS.get,
                ("maxIter", "maxDepth", "stepSize", "minInstancesPerNode"),
            )
        )
        return booster.fit(
            train_df,
            row_count,
            features,
            label,
            lit(1.0) if weight is None else weight,
            log_odds,
        )
    estimator_cls = GBTClassifier if log_odds else GBTRegressor
    model = fit_regressor(
        estimator_cls(**_SETTINGS), train_df, features, label, weight
    ).fitted
    scale = 2 if log_odds else 1  # MLlib's margin is half the log-odds.
    return [
        _flatten_tree(tree._java_obj.rootNode(), scale * w)
        for tree, w in zip(model.trees, model.treeWeights)
    ]


def predict_forest(
    forests: Sequence[Forest], number: Column, feature_cols: Sequence[Column]
) -> Column:
    """Evaluate the forest at index ``number`` on ``feature_cols`` and return the sum of its tree outputs."""
    trees = from_json(lit(json.dumps(forests)), f"array<array<array<{_NODE}>>>")[number]

    def predict_tree(tree: Column, values: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            return tree[
                when(
                    values[node["feature"]] <= node["threshold"], node["left"]
                ).otherwise(node["right"])
            ]

        return aggregate(lit(list(range(_DEPTH))), tree[0], descend)["value"]

    def sum_predictions(values: Column) -> Column:
        return aggregate(
            trees, lit(0.0), lambda acc, tree: acc + predict_tree(tree, values)
        )

    return transform(
        array(array(*(column.cast("double") for column in feature_cols))),
        sum_predictions,
    )[0]


@dataclass(frozen=True)
class GroupForests(GroupModels):
    """One forest per group. The table's ``model`` column is an index into ``forests``."""

    forests: Sequence[Forest] = ()

    def output(self, feature_cols: Sequence[Column]) -> Column:
        return predict_forest(self.forests, col("model"), feature_cols)


def fit_forests_by_group(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    label: str,
    weight: str | None = None,
    log_odds: bool = False,
) -> GroupForests:
    """Fit one forest per group concurrently, using all of each group's rows."""
    projected_df = df.select(
        *by, *features, label, (col(weight) if weight else lit(1.0)).alias("_weight")
    )
    train_df = materialize(projected_df.sortWithinPartitions(*by))
    keys_df = train_df.select(*by).distinct().limit(MAX_GROUPS + 1).coalesce(1)
    lookup_df = materialize(
        keys_df.withColumn("model", monotonically_increasing_id().cast("int"))
    )
    groups = sorted(lookup_df.collect(), key=lambda group: group.model)
    if len(groups) > MAX_GROUPS:
        raise ValueError(
            f"Boosted trees are fitted for at most {MAX_GROUPS} groups; use the linear learner"
        )

    group_dfs = (
        train_df.where(reduce(and_, (col(name) == group[name] for name in by)))
        for group in groups
    )
    fit_tasks = (
        partial(fit_forest, group_df, features, label, col("_weight"), log_odds)
        for group_df in group_dfs
    )
    return GroupForests(
        lookup_df, by, features, run_concurrently(df.sparkSession, *fit_tasks)
    )
