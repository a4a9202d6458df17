import numpy as np
import pytest
from pyspark.sql.functions import col

from headworks.learning import metrics
from tests.support import create_df, compute_pairwise_auc


def test_regression_metrics_match_hand_computed_values(spark):
    df = create_df(spark, "actual double, predicted double", [(0, 1), (2, 1), (4, 5)])
    assert tuple(
        df.agg(*metrics.regression_measures("actual", "predicted")).first()
    ) == (3, 37.5, 1, 1 - 3 / 8)


def test_undefined_regression_metrics_are_null(spark):
    df = create_df(spark, "actual double, predicted double", [(0, 1), (0, 1)])
    assert tuple(
        df.agg(*metrics.regression_measures("actual", "predicted")).first()
    ) == (2, None, 1, None)


def test_missing_class_has_zero_metrics(spark):
    df = create_df(spark, "actual int, predicted int", [(0, 0), (0, 0), (0, 1), (1, 1)])
    rows = metrics.class_measures(df, "actual", "predicted", classes=3).collect()
    result = [
        (row.precision_score, row.recall_score, row.f1_score, row.false_positive_rate)
        for row in rows
    ]
    np.testing.assert_allclose(
        result, [(1, 2 / 3, 0.8, 0), (0.5, 1, 2 / 3, 1 / 3), (0, 0, 0, 0)]
    )
    assert rows[0].macro_f1 == pytest.approx((0.8 + 2 / 3) / 3)


def test_auc_matches_pairwise_reference(spark):
    rng = np.random.default_rng(2)
    labels = rng.random(4000) < 0.3
    scores = (labels + rng.normal(size=4000)).clip(0).round(3)
    rows = [("large", bool(label), score) for label, score in zip(labels, scores)] + [
        ("one class", True, 1.0)
    ]
    auc_df = metrics.roc_auc(
        create_df(spark, "part string, label boolean, x double", rows),
        col("label"),
        "x",
        "part",
    )
    assert {row.part: row.auc for row in auc_df.collect()} == {
        "large": pytest.approx(compute_pairwise_auc(labels, scores), abs=1e-12),
        "one class": None,
    }


def test_threshold_sweep_selects_highest_threshold_meeting_min_recall(spark):
    rows = [("a", True, score) for score in (0.9, 0.8, 0.6, 0.55, 0.1)] + [
        ("a", False, 0.7),
        ("b", False, 0.9),
    ]
    df = create_df(spark, "zone string, label boolean, score double", rows)
    sweep_df = metrics.threshold_sweep(
        df, "zone", col("label"), "score", [0.25, 0.5, 0.55, 0.6], fallback=0.5
    )
    chosen = sorted(map(tuple, sweep_df.where("is_chosen").drop("is_chosen").collect()))
    assert chosen == [("a", 0.55, 5, 4, 0.8, 0.8), ("b", 0.5, 1, 0, 0, 0)]


def test_criteria_are_evaluated_and_null_metrics_fail(spark):
    metrics_df = create_df(spark, "n bigint, mape double, r2 double", [(5, 9.5, None)])
    result_df = metrics.evaluate_criteria(metrics_df, {"mape": "< 10", "r2": "> 0.7"})
    assert [tuple(row) for row in result_df.collect()] == [
        ("n", 5, None, None),
        ("mape", 9.5, "< 10", True),
        ("r2", None, "> 0.7", False),
    ]
