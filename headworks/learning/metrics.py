"""Exact evaluation metrics, computed over a whole table or per group, without binning or sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from headworks.functions.encoding import first_match, map_values, threshold_label
from headworks.functions.numeric import as_column, share
from headworks.operators.aggregates import sum_or_zero, weighted_count
from headworks.operators.statistics import has_multiple_values
from headworks.operators.windows import OrderedGroups
from headworks.session import materialize

TARGET_RECALL = 0.8

CLASS_REPORT_SCHEMA = """class_value int, class_size bigint, support bigint, predicted_count bigint,
    true_positives bigint, precision_score double, recall_score double, f1_score double"""


def null_unless_positive(name: str) -> Column:
    return when(col(name) > 0, col(name))


def mape_pct(actual: Column | str, predicted: Column | str) -> Column:
    """Return the mean absolute percentage error, excluding rows whose actual value is zero."""
    return 100 * avg(
        F.abs(try_divide(as_column(actual) - as_column(predicted), actual))
    )


def rmse(actual: Column | str, predicted: Column | str) -> Column:
    return sqrt(_mean_squared_error(actual, predicted))


def r2(actual: Column | str, predicted: Column | str) -> Column:
    """Return the coefficient of determination (R-squared), or null if the actual value is constant."""
    return when(
        has_multiple_values(actual),
        1 - try_divide(_mean_squared_error(actual, predicted), var_pop(actual)),
    )


def _mean_squared_error(actual: Column | str, predicted: Column | str) -> Column:
    error = as_column(actual).cast("double") - as_column(predicted)
    return avg(error * error)


def regression_measures(actual: Column | str, predicted: Column | str) -> list[Column]:
    """Return the aggregates ``n``, ``mape_pct``, ``rmse`` and ``r2``. Both inputs are assumed to be non-null."""
    return [
        count("*").alias("n"),
        mape_pct(actual, predicted).alias("mape_pct"),
        rmse(actual, predicted).alias("rmse"),
        r2(actual, predicted).alias("r2"),
    ]


def binary_measures(is_actual: Column, is_predicted: Column) -> list[Column]:
    """Return binary classification counts and metrics as aggregates. A ratio with a zero denominator is 0."""
    support = count_if(is_actual)
    n_predicted = count_if(is_predicted)
    true_positives = count_if(is_actual & is_predicted)
    return [
        support.alias("support"),
        n_predicted.alias("predicted_count"),
        true_positives.alias("true_positives"),
        share(true_positives, n_predicted).alias("precision_score"),
        share(true_positives, support).alias("recall_score"),
        share(2 * true_positives, support + n_predicted).alias("f1_score"),
        share(n_predicted - true_positives, count("*") - support).alias(
            "false_positive_rate"
        ),
    ]


def class_measures(
    df: DataFrame, actual: str, predicted: str, classes: int
) -> DataFrame:
    """Compute :func:`binary_measures` per zero-based ``class_value``, including absent classes, and ``macro_f1``."""
    per_class = [
        struct(
            lit(c).alias("class_value"),
            *binary_measures(col(actual) == c, col(predicted) == c),
        )
        for c in range(classes)
    ]
    f1_sum = aggregate("classes.f1_score", lit(0.0), lambda acc, f1: acc + f1)
    metrics_df = df.agg(array(*per_class).alias("classes"))
    return metrics_df.select(inline("classes"), (f1_sum / classes).alias("macro_f1"))


def class_report(
    scored_df: DataFrame, is_test: Column, is_actual: Column, is_predicted: Column
) -> DataFrame:
    """Return two ``CLASS_REPORT_SCHEMA`` rows, with each class's size in the full table and its test set metrics."""
    per_class = [
        struct(
            lit(value).alias("class_value"),
            count_if(actual).alias("class_size"),
            *binary_measures(is_test & actual, is_test & predicted),
        )
        for value, (actual, predicted) in enumerate(
            [(~is_actual, ~is_predicted), (is_actual, is_predicted)]
        )
    ]
    return (
        scored_df.agg(array(*per_class).alias("classes"))
        .select(inline("classes"))
        .drop("false_positive_rate")
    )


def roc_auc(
    df: DataFrame, is_positive: Column, score: str, by: str | None = None
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc``, which is null unless both classes are present.

    The AUC is the fraction of (positive, negative) pairs that the score ranks correctly, with ties counting as
    half. To avoid generating the pairs, rows are counted by score and a running sum gives the number of
    negatives below each score.
    """
    counts_df = materialize(
        df.groupBy((col(by) if by else lit("all")).alias("_group"), score).agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
        )
    )
    ranked_df = OrderedGroups.measure(counts_df, "_group", [score]).running_sum(
        counts_df, "up_to", col("negatives")
    )
    totals_df = ranked_df.groupBy(*([col("_group").alias(by)] if by else [])).agg(
        sum_or_zero("positives").alias("n_positive"),
        sum_or_zero("negatives").alias("n_negative"),
        F.sum(col("positives") * (col("up_to") - col("negatives") / 2)).alias("auc"),
    )
    return totals_df.withColumn(
        "auc", try_divide("auc", col("n_positive").cast("double") * col("n_negative"))
    )


def threshold_sweep(
    df: DataFrame,
    by: str,
    is_positive: Column,
    score: Column | str,
    thresholds: Sequence[float],
    fallback: float,
) -> DataFrame:
    """Compute recall and precision per group and ``threshold``, flagging rows that score at or above the threshold.

    ``is_chosen`` marks the group's highest threshold that meets the target recall, or the fallback if none does. Rows
    are pre-aggregated by the highest threshold they reach, to avoid exploding every input row per threshold.
    """
    highest_reached = threshold_label(
        score, {threshold: threshold for threshold in thresholds}
    )
    counts_df = df.groupBy(by, highest_reached.alias("reached")).agg(
        count("*").alias("rows"), count_if(is_positive).alias("positives")
    )
    threshold = col("threshold")
    is_flagged = col("reached") >= threshold
    n_flagged = weighted_count(is_flagged, "rows")
    true_positives = weighted_count(is_flagged, "positives")
    metrics_df = (
        counts_df.repartition(by)
        .withColumn("threshold", explode(lit(list(thresholds))))
        .groupBy(by, threshold)
        .agg(
            n_flagged.alias("n_flagged"),
            true_positives.alias("true_positives"),
            share(true_positives, F.sum("positives")).alias("recall_score"),
            share(true_positives, n_flagged).alias("precision_score"),
        )
    )
    best_threshold = F.max(when(col("recall_score") >= TARGET_RECALL, threshold)).over(
        Window.partitionBy(by)
    )
    return metrics_df.withColumn(
        "is_chosen", threshold == coalesce(best_threshold, lit(fallback))
    )


def evaluate_criteria(
    df: DataFrame, criteria: Mapping[str, str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot metric columns into ``metric`` and ``value`` rows, each with its ``criterion`` and whether it is ``met``.

    Criteria have the form ``{"mape_pct": "< 10"}``. A null value never meets its criterion.
    """
    metric_cols = [
        col(name).cast("double").alias(name) for name in df.columns if name not in by
    ]
    unpivoted_df = df.unpivot(list(by), metric_cols, "metric", "value")
    if not criteria:
        return unpivoted_df.withColumns(
            {"criterion": lit(None).cast("string"), "met": lit(None).cast("boolean")}
        )
    is_met = first_match(
        (col("metric") == metric, expr(f"coalesce(value {criterion}, false)"))
        for metric, criterion in criteria.items()
    )
    return unpivoted_df.withColumns(
        {"criterion": map_values("metric", criteria), "met": is_met}
    )
