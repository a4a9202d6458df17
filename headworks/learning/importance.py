"""Feature importance, measured as each feature's contribution to a model's predictions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import comb

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    when,
)

from headworks.functions.numeric import share


def shapley_values(
    df: DataFrame,
    predict: Callable[[DataFrame, str], DataFrame],
    features: Sequence[str],
    row_id: str,
) -> DataFrame:
    """Compute exact Shapley values per row, with one column per feature, for any model with few features.

    Each row is scored once per coalition, with the features outside the coalition set to their means. A row's values
    sum to its prediction minus the prediction at the feature means. Coalitions are aggregated before the shuffle.
    ``df`` should be materialized.
    """
    n = len(features)
    means = df.agg(*map(avg, features)).first()
    is_member = {
        name: expr(f"getbit(_coalition, {bit}) = 1")
        for bit, name in enumerate(features)
    }
    coalitions_df = df.withColumn(
        "_coalition", explode(sequence(lit(0), lit(2**n - 1)))
    ).withColumns(
        {
            name: when(is_member[name], col(name)).otherwise(mean)
            for name, mean in zip(features, means)
        }
    )
    weights = lit([1 / (n * comb(n - 1, k)) for k in range(n)])
    size = bit_count("_coalition")
    signed_weights = {
        name: when(is_member[name], weights[size - 1]).otherwise(-weights[size])
        for name in features
    }
    agg_exprs = (
        F.sum(col("_value") * signed_weights[name]).alias(name) for name in features
    )
    return predict(coalitions_df, "_value").groupBy(row_id).agg(*agg_exprs)


def rank_by_shapley_value(shapley_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features by their mean absolute :func:`shapley_values`."""
    means_df = shapley_df.agg(*(avg(F.abs(name)).alias(name) for name in features))
    return _rank_features(
        means_df.unpivot(
            [], list(features), "feature", "mean_abs_contribution"
        ).dropna()
    )


def feature_contributions(
    df: DataFrame,
    predict: Callable[[DataFrame, str], DataFrame],
    features: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Rank features by their mean absolute contribution to the predictions for all rows of a materialized table.

    A feature's contribution to a row is the change in the prediction when the feature is replaced by its
    mean. For a model that is linear in its features this is exactly the Shapley value.

    ``predict(df, name)`` appends the prediction. ``features`` maps each feature to the columns that encode it,
    such as the one-hot columns of a categorical feature.
    """
    column_to_feature = {
        column: feature for feature, columns in features.items() for column in columns
    }
    means = df.selectExpr(*(f"avg(`{column}`)" for column in column_to_feature)).first()
    feature = col("feature")
    ablated_cols = {
        column: when(feature == column_to_feature[column], mean).otherwise(col(column))
        for column, mean in zip(column_to_feature, means)
    }
    exploded_df = predict(df, "_with").withColumn(
        "feature", explode(lit(list(features)))
    )
    scored_df = predict(exploded_df.withColumns(ablated_cols), "_without")
    return _rank_features(
        scored_df.groupBy(feature).agg(
            expr("avg(abs(_with - _without)) AS mean_abs_contribution")
        )
    )


def _rank_features(importance_df: DataFrame) -> DataFrame:
    importance = col("mean_abs_contribution")
    feature = col("feature")
    return importance_df.select(
        "*",
        share(importance, F.sum(importance).over(Window.partitionBy())).alias("share"),
        row_number().over(Window.orderBy(importance.desc(), feature)).alias("rank"),
    )
