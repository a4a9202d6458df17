"""Drought risk models based on recent rainfall.

A separate model is trained per climate zone, because normal rainfall varies widely between zones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, concat_ws, count, explode, lit, when

from headworks.functions.numeric import flag
from headworks.learning.boosting import LINEAR, fit_forests_by_group, uses_trees
from headworks.learning.estimators import LAST_TRAINING_YEAR
from headworks.learning.grouped import GroupModels, fit_logistic_by_group
from headworks.learning.metrics import (
    TARGET_RECALL,
    binary_measures,
    evaluate_criteria,
    roc_auc,
    threshold_sweep,
)
from headworks.operators.aggregates import latest_per_key
from headworks.operators.sampling import (
    in_test_set,
    assign_stratified_folds,
    with_class_weights,
)
from headworks.operators.statistics import has_multiple_values
from headworks.plans.warehouse.dimensions import rainfall_dimension
from headworks.session import run_concurrently, materialize
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

ZONE = "climate_zone"
LABEL = "is_drought_year"

_RAIN_FEATURES = (
    "rain_lag_1m",
    "rain_3m_sum",
    "rain_6m_sum",
    "rainy_days",
    "departure_from_normal_pct",
)
SCORE_FEATURES = (*_RAIN_FEATURES, "rainfall_mm")
FORECAST_FEATURES = (*_RAIN_FEATURES, "annual_rainfall_mm")

MIN_ZONE_MONTHS = 30
TEST_FRACTION = 0.25
NUM_FOLDS = 5
THRESHOLDS = tuple(percent / 100 for percent in range(5, 95, 5))
DEFAULT_THRESHOLD = 0.5

# Sentinel fold ID for the model that is fitted on the full training set, with no fold held out.
_FULL_MODEL_FOLD = -1


def _is_drought() -> Column:
    return col(LABEL) == 1


def build_drought_examples(
    rainfall_data: DataFrame, cities: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the city-months with no nulls in the climate zone, label or ``features``."""
    city_months = rainfall_dimension(rainfall_data).join(
        cities.select("city_id", ZONE, "annual_rainfall_mm"), "city_id"
    )
    return city_months.select(
        "rain_id", "city_id", ZONE, "year", "month", LABEL, *features
    ).dropna()


def _filter_zones(examples: DataFrame, condition: Column) -> DataFrame:
    """Keep only the examples from zones that satisfy the aggregate ``condition``."""
    eligible_zones = (
        examples.groupBy(ZONE).agg(condition.alias("is_usable")).where("is_usable")
    )
    return materialize(
        examples.join(eligible_zones, ZONE, "left_semi").select(*examples.columns)
    )


def build_forecast_examples(raw: RawTables, last_training_year: int) -> DataFrame:
    """Return examples for zones with both classes in the training years and a drought in the test year."""
    is_training = col("year") <= last_training_year
    is_test = col("year") == last_training_year + 1
    examples = build_drought_examples(
        raw["rainfall_data"], raw["cities"], FORECAST_FEATURES
    )
    return _filter_zones(
        examples,
        has_multiple_values(when(is_training, col(LABEL)))
        & bool_or(is_test & _is_drought()),
    )


def fit_drought(
    train_df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    learner: str,
) -> GroupModels:
    """Fit a model of the log-odds of drought per group. ``train_df`` must have a ``class_weight`` column."""
    if uses_trees(learner):
        return fit_forests_by_group(
            train_df, group_cols, features, LABEL, "class_weight", log_odds=True
        )
    return fit_logistic_by_group(train_df, group_cols, features, LABEL, "class_weight")


def fit_with_thresholds(
    train_df: DataFrame, learner: str = LINEAR
) -> tuple[GroupModels, DataFrame]:
    """Return each zone's model and the highest ``threshold`` that meets the target recall on out-of-fold predictions.

    The cross-validation and full models of all zones are fitted together, sharing the same passes over the data.
    """
    with_strata = train_df.withColumn("stratum", concat_ws(":", LABEL, ZONE))
    with_folds = materialize(
        with_class_weights(
            assign_stratified_folds(with_strata, "stratum", "rain_id", NUM_FOLDS),
            LABEL,
            [ZONE],
        )
    )
    cv_train_df = with_folds.withColumn(
        "held_out", explode(lit([_FULL_MODEL_FOLD, *range(NUM_FOLDS)]))
    ).where("fold != held_out")
    models = fit_drought(cv_train_df, [ZONE, "held_out"], FORECAST_FEATURES, learner)

    oof_predictions = models.probability(
        with_folds.withColumnRenamed("fold", "held_out"), "chance"
    )
    threshold_metrics = threshold_sweep(
        oof_predictions, ZONE, _is_drought(), "chance", THRESHOLDS, DEFAULT_THRESHOLD
    )
    full_models = replace(
        models, table=models.table.where(col("held_out") == _FULL_MODEL_FOLD), by=[ZONE]
    )
    return full_models, threshold_metrics.where("is_chosen").select(ZONE, "threshold")


def _evaluate_by_zone(predictions: DataFrame) -> DataFrame:
    metrics = predictions.groupBy(ZONE, "threshold").agg(
        *binary_measures(_is_drought(), col("drought_risk_flag") == 1)
    )
    return metrics.join(
        roc_auc(predictions, _is_drought(), "drought_probability", by=ZONE), ZONE
    ).selectExpr(
        ZONE,
        "threshold",
        "recall_score AS test_recall",
        "precision_score AS test_precision",
        "auc AS test_auc",
        "n_positive + n_negative AS n_test",
        "n_positive AS n_test_drought",
    )


def drought_risk_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    learner: str = LINEAR,
) -> DataFrame:
    """Score the probability that each city-month belongs to a drought year.

    Zones with fewer than 30 city-months, or with only one class, are skipped.
    """
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    examples = build_drought_examples(
        raw["rainfall_data"], raw["cities"], SCORE_FEATURES
    )
    examples = examples.withColumn("is_test", in_test_set(TEST_FRACTION, "rain_id"))
    examples = _filter_zones(
        examples, (count("*") >= MIN_ZONE_MONTHS) & has_multiple_values(LABEL)
    )
    train_df = materialize(
        with_class_weights(examples.where("NOT is_test"), LABEL, [ZONE])
    )
    models = fit_drought(train_df, [ZONE], SCORE_FEATURES, learner)

    scores = models.probability(examples, "drought_probability").drop(*SCORE_FEATURES)
    scores = store.publish("drought_risk_scores", scores, database=True)
    is_at_risk = col("drought_probability") >= DEFAULT_THRESHOLD
    metrics = (
        scores.where("is_test")
        .groupBy(ZONE)
        .agg(*binary_measures(_is_drought(), is_at_risk))
    )
    store.write_csv(
        "drought_risk_scores_metrics",
        evaluate_criteria(metrics, {"recall_score": f">= {TARGET_RECALL}"}, [ZONE]),
    )
    return scores


def drought_risk_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
    learner: str = LINEAR,
) -> DataFrame:
    """Flag cities at risk of drought based on their latest month, using a per-zone threshold tuned for 80% recall.

    Thresholds are tuned on the training years only. Each row includes its zone's test metrics for the following year.
    Zones with only one class in the training set, or with no drought in the test year, are skipped.
    """
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    raw.require("rainfall_data", "cities")
    examples = build_forecast_examples(raw, last_training_year)
    models, thresholds = fit_with_thresholds(
        examples.where(col("year") <= last_training_year), learner
    )

    is_at_risk = flag(col("drought_probability") >= col("threshold")).alias(
        "drought_risk_flag"
    )
    predictions = (
        models.probability(examples, "drought_probability")
        .join(thresholds, ZONE)
        .select("*", is_at_risk)
    )
    predictions = materialize(predictions.drop(*FORECAST_FEATURES))
    metrics = materialize(
        _evaluate_by_zone(predictions.where(col("year") == last_training_year + 1))
    )
    latest = latest_per_key(
        predictions, ["city_id"], ["year", "month", "rain_id"]
    ).drop("threshold")
    forecast = latest.join(metrics, ZONE).select(
        "city_id",
        ZONE,
        "year",
        "month",
        "drought_probability",
        "drought_risk_flag",
        *metrics.columns[1:],
    )
    metrics_report = metrics.withColumn(
        "recall_criterion_met", col("test_recall") > TARGET_RECALL
    )
    published, _ = run_concurrently(
        spark,
        partial(store.publish, "drought_risk_forecast", forecast, database=True),
        partial(store.write_csv, "drought_risk_forecast_metrics", metrics_report),
    )
    return published
