"""Complaint volume prediction for outages, used to plan call centre staffing.

Complaints scale multiplicatively with outage duration and size, so the models are linear in the logarithms of both.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expm1, greatest, lit, log1p

from headworks.functions.calendar import is_monsoon_month
from headworks.functions.encoding import bin_right_closed, ordinal_code
from headworks.functions.numeric import (
    flag,
    round_half_even,
    safe_ratio,
    round_to_bigint,
    zero_if_null,
)
from headworks.functions.water import OUTAGE_SEVERITIES
from headworks.learning import metrics
from headworks.learning.estimators import Model, fit_regressor, fit_robust_regressor
from headworks.learning.importance import feature_contributions
from headworks.operators.joins import skew_aware_join
from headworks.operators.sampling import in_test_set
from headworks.operators.windows import with_global_row_number
from headworks.plans.warehouse.facts import outage_fact
from headworks.session import run_concurrently, materialize
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

MEASURES = (
    "duration_hours",
    "population_affected",
    "num_wards_affected",
    "estimated_supply_loss_mld",
)
DURATION_EDGES = (float("-inf"), 24, 72, 168, float("inf"))
DEFAULT_SEVERITY = OUTAGE_SEVERITIES.index("Medium")

TEST_SIZE_PCT = 20
MIN_R2 = 0.7
NUM_TOP_FEATURES = 5
INTERVAL_QUANTILES = (0.05, 0.95)

# Causes are free text, and each gets its own effect. This pseudo-count shrinks the effects of rare causes towards 0.
_CAUSE_SMOOTHING = 1

# Null counts are fitted as 0. Rows whose log-scale residual exceeds this threshold, as those do, are down-weighted.
_LOG_TOLERANCE = 0.4

# Maps each feature name to the named column expressions that encode it.
Features = Mapping[str, Mapping[str, Column]]


def _clipped_log1p(value: Column | str) -> Column:
    return log1p(greatest(value, lit(0)))


def _to_complaint_count(log_count: Column) -> Column:
    return greatest(expm1(log_count), lit(0.0))


def _default_learner() -> Estimator:
    return LinearRegression(solver="normal", regParam=1e-4)


def size_features() -> Features:
    """Return each log-transformed measure, with an indicator for non-positive or null values."""
    return {
        name: {
            f"log_{name}": _clipped_log1p(name),
            f"no_{name}": flag(_clipped_log1p(name) == 0),
        }
        for name in MEASURES
    }


def context_features() -> Features:
    """Return the outage's calendar, severity, per-ward loss and duration bucket features."""
    columns = {
        "start_month": col("month"),
        "start_year": col("year"),
        "is_monsoon": is_monsoon_month("month"),
        "severity_code": ordinal_code("severity", OUTAGE_SEVERITIES, DEFAULT_SEVERITY),
        "loss_per_ward": _clipped_log1p(
            safe_ratio("estimated_supply_loss_mld", "num_wards_affected", 1)
        ),
        "duration_class": bin_right_closed(
            zero_if_null("duration_hours"), DURATION_EDGES, range(4)
        ),
    }
    return {name: {name: column} for name, column in columns.items()}


def _fit_with_cause_effects(
    outages: DataFrame,
    is_training: Column,
    features: Features,
    fit: Callable[[DataFrame, Sequence[str], str], Model],
) -> tuple[Model, DataFrame]:
    """Return the fitted model and the outages with ``log_complaints``, the feature columns and ``cause_effect`` added.

    Each cause is target-encoded as its smoothed mean training residual from a baseline model on the other features.
    This only takes an aggregation and a join, so it scales to any number of distinct causes.
    """
    columns = {
        name: column
        for feature_cols in features.values()
        for name, column in feature_cols.items()
    }
    examples = outages.withColumns(
        {**columns, "log_complaints": _clipped_log1p("complaint_count")}
    )
    train_df = examples.where(is_training)
    baseline_df = fit_regressor(
        _default_learner(), train_df, list(columns), "log_complaints"
    ).predict(train_df, "rough")
    effect = F.sum(col("log_complaints") - col("rough")) / (
        count("*") + _CAUSE_SMOOTHING
    )
    effects = materialize(
        baseline_df.where("cause IS NOT NULL")
        .groupBy("cause")
        .agg(effect.alias("cause_effect"))
    )
    examples = skew_aware_join(
        examples, effects, "cause", "disruption_id", "left"
    ).fillna({"cause_effect": 0.0})
    return (
        fit(examples.where(is_training), [*columns, "cause_effect"], "log_complaints"),
        examples,
    )


def _write_top_features(
    store: Store, model: Model, tested: DataFrame, features: Features
) -> None:
    ranking = feature_contributions(
        tested, model.predict, {**features, "cause": ["cause_effect"]}
    )
    store.write_csv(
        "complaint_volume_model_features",
        ranking.orderBy("rank").limit(NUM_TOP_FEATURES),
    )


def complaint_volume_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    estimator: Estimator | None = None,
) -> DataFrame:
    """Predict the complaint count per outage and affected ward from the outage's cause, duration, size and season.

    A random 20% of rows is held out. Other wards of the same outage may be in the training set, so the time-based
    split in ``complaint_volume_intervals`` is the stricter test.
    """
    store = Store(spark, output_dir)
    outages = outage_fact(RawTables(spark, input_dir), "resolution_action")
    is_test = in_test_set(TEST_SIZE_PCT / 100, "disruption_id", "ward_id")
    outages = materialize(outages.withColumn("is_test", is_test))
    features = size_features() | context_features()
    fit = partial(
        fit_robust_regressor, estimator or _default_learner(), tolerance=_LOG_TOLERANCE
    )
    model, examples = _fit_with_cause_effects(outages, ~col("is_test"), features, fit)

    keys = ("disruption_id", "ward_id", "city_id", "cause")
    predicted_count = round_to_bigint(_to_complaint_count(col("log_predicted"))).alias(
        "predicted_complaints"
    )
    predictions = model.predict(examples, "log_predicted").select(
        *keys, "duration_hours", "complaint_count", "is_test", predicted_count
    )
    predictions = store.write_table("complaint_predictions", predictions)
    test_df = predictions.where("is_test AND complaint_count IS NOT NULL")
    test_metrics = test_df.agg(
        *metrics.regression_measures("complaint_count", "predicted_complaints")
    )
    run_concurrently(
        spark,
        partial(
            store.write_csv,
            "complaint_volume_model_metrics",
            metrics.evaluate_criteria(test_metrics, {"r2": f">= {MIN_R2}"}),
        ),
        partial(_write_top_features, store, model, examples.where("is_test"), features),
        partial(store.write_csv, "complaint_predictions", predictions.drop("is_test")),
        partial(
            store.write_documents,
            "complaint_predictions",
            predictions.select(*keys, "predicted_complaints"),
        ),
    )
    return predictions


def _evaluate_intervals(intervals: DataFrame) -> DataFrame:
    test_metrics = intervals.agg(
        metrics.r2(_clipped_log1p("actual"), _clipped_log1p("predicted")).alias(
            "r2_log"
        ),
        metrics.r2("actual", "predicted").alias("r2"),
        metrics.rmse("actual", "predicted").alias("rmse"),
        avg(flag(col("actual").between(col("lower_90"), col("upper_90")))).alias(
            "coverage"
        ),
    )
    return metrics.evaluate_criteria(test_metrics, {"r2_log": f"> {MIN_R2}"})


def complaint_volume_intervals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    estimator: Estimator | None = None,
) -> DataFrame:
    """Train on older outages and predict complaint counts for the latest 20%, with a 90% prediction interval.

    The bounds add the 5% and 95% quantiles of the training residuals to each prediction, on the log scale.
    """
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    raw.require("supply_disruptions")
    output_cols = ("disruption_id", "ward_id", "cause", *MEASURES)
    outages = outage_fact(raw, "resolution_action").dropna(
        subset=["cause", "complaint_count", *MEASURES]
    )
    outages = materialize(outages.select(*output_cols, "start_date", "complaint_count"))
    is_training = col("position") <= outages.count() * (100 - TEST_SIZE_PCT) // 100
    outages = materialize(
        with_global_row_number(
            outages, "position", ["start_date", "disruption_id", "ward_id"]
        )
    )

    fit = partial(fit_regressor, estimator or _default_learner())
    model, examples = _fit_with_cause_effects(
        outages, is_training, size_features(), fit
    )
    scored = model.predict(examples, "log_predicted")
    log_predicted = col("log_predicted")
    residuals = scored.where(is_training).select(
        (col("log_complaints") - log_predicted).alias("error")
    )
    lower_offset, upper_offset = residuals.approxQuantile(
        "error", INTERVAL_QUANTILES, relativeError=0.001
    )

    offsets = {"predicted": 0.0, "lower_90": lower_offset, "upper_90": upper_offset}
    intervals = scored.where(~is_training).select(
        *output_cols,
        col("complaint_count").alias("actual"),
        *(
            round_half_even(_to_complaint_count(log_predicted + offset), 1).alias(name)
            for name, offset in offsets.items()
        ),
    )
    intervals = store.publish("complaint_volume_intervals", intervals)
    store.write_csv(
        "complaint_volume_intervals_metrics", _evaluate_intervals(intervals)
    )
    return intervals
