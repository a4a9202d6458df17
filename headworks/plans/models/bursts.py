"""Pipe burst risk model for wards, trained on pipe attributes and burst history."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, explode, when

from headworks.functions import water
from headworks.functions.encoding import threshold_label
from headworks.learning.estimators import fit_classifier
from headworks.learning.metrics import (
    binary_measures,
    class_report,
    evaluate_criteria,
    roc_auc,
)
from headworks.operators.joins import with_match_flag
from headworks.operators.medians import compute_column_ranges
from headworks.operators.sampling import in_test_set
from headworks.operators.scaling import fill_with_medians
from headworks.plans.warehouse.dimensions import infrastructure_dimension
from headworks.session import run_concurrently, materialize
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

BURST_RISK = "pipe_burst_risk"

BURST_CAUSE = "Pipeline Burst"
MEASURES = (
    "pipe_age_years",
    "pipeline_condition_encoded",
    "estimated_leakage_pct",
    "last_major_repair_year",
)
FEATURES = (
    *MEASURES,
    *(f"mat_{material.lower()}" for material in water.PIPE_MATERIALS),
)
TEST_FRACTION = 0.25
RISK_THRESHOLDS = {"High": 0.6, "Medium": 0.35}


def build_burst_examples(
    infrastructure: DataFrame, supply_disruptions: DataFrame
) -> DataFrame:
    """Impute missing pipe measures with medians and label each record by whether a burst ever affected its ward."""
    pipes = infrastructure_dimension(infrastructure)
    bursts = supply_disruptions.where(col("cause") == BURST_CAUSE)
    burst_wards = bursts.select(explode(water.affected_ward_items()).alias("ward_id"))
    imputed = fill_with_medians(pipes, compute_column_ranges(pipes, MEASURES))
    return with_match_flag(imputed, burst_wards, "ward_id", "burst_label")


def risk_label() -> Column:
    """Bucket the risk score into a label. Pipes that are old and in poor condition are Critical regardless of score."""
    score_label = threshold_label("risk_score", RISK_THRESHOLDS, default="Low")
    return when(water.has_old_pipes() & water.has_poor_pipes(), "Critical").otherwise(
        score_label
    )


def _write_metrics(store: Store, scores: DataFrame) -> None:
    test_df = scores.where("is_test")
    had_burst = col("burst_label") == 1
    threshold_metrics = test_df.agg(
        *binary_measures(had_burst, col("risk_score") >= RISK_THRESHOLDS["Medium"])
    )
    metrics = evaluate_criteria(roc_auc(test_df, had_burst, "risk_score")).union(
        evaluate_criteria(threshold_metrics)
    )
    store.write_csv("pipe_burst_risk_metrics", metrics)


def pipe_burst_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    estimator: Estimator | None = None,
) -> DataFrame:
    """Score and label each ward's pipe burst risk so that crews can prioritise inspections."""
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    examples = build_burst_examples(raw["infrastructure"], raw["supply_disruptions"])
    examples = materialize(
        examples.withColumn("is_test", in_test_set(TEST_FRACTION, "infra_id"))
    )
    learner = estimator or LogisticRegression(regParam=0.02, tol=1e-4)
    model = fit_classifier(
        learner, examples.where("NOT is_test"), FEATURES, "burst_label", balanced=True
    )

    pipe_cols = (
        "pipe_age_years",
        "pipeline_condition",
        "estimated_leakage_pct",
        "pipeline_material",
    )
    risk_cols = (
        "burst_label",
        "is_test",
        "risk_score",
        risk_label().alias("risk_label"),
    )
    scores = model.probability(examples, "risk_score").select(
        "infra_id", "ward_id", "city_id", *pipe_cols, *risk_cols
    )
    scores = store.write_table(BURST_RISK, scores)
    export_df = scores.drop("burst_label", "is_test")
    timestamped_df = export_df.withColumn("timestamp", current_timestamp())
    is_flagged = col("risk_score") >= RISK_THRESHOLDS["Medium"]
    class_metrics = class_report(
        scores, col("is_test"), col("burst_label") == 1, is_flagged
    )
    run_concurrently(
        spark,
        partial(_write_metrics, store, scores),
        partial(store.write_csv, "pipe_burst_risk_classes", class_metrics),
        partial(store.write_csv, BURST_RISK, export_df),
        partial(store.write_documents, BURST_RISK, timestamped_df, ["risk_label"]),
    )
    return scores.drop("pipeline_material")
