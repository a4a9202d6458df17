"""Anomaly detection for readings with a severe drop in supply.

The label is derived from supply efficiency, which is also a feature (target leakage). High scores therefore show
that the model has learned the labelling rule, not that it has predictive power.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from headworks.functions.numeric import flag
from headworks.learning.estimators import fit_classifier
from headworks.learning.metrics import binary_measures, class_report, evaluate_criteria
from headworks.operators.sampling import SEED, in_test_set
from headworks.plans.warehouse.facts import supply_fact
from headworks.session import run_concurrently, materialize
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

ANOMALY_SCORES = "supply_anomaly_scores"

FEATURES = (
    "supply_efficiency_pct",
    "hours_of_supply",
    "nrw_vs_benchmark",
    "supply_roll_4w_avg",
    "supply_lag_1w",
)
TEST_FRACTION = 0.2
ALERT_THRESHOLD = 0.5
ACCEPTANCE_CRITERIA = {"precision_score": "> 0.85", "false_positive_rate": "< 0.05"}

# Anomalies are so rare that sharing a coarse bin with normal readings would hurt precision.
_SPLIT_CANDIDATES = 1024

_KEY_COLUMNS = ("supply_id", "ward_id", "city_id", "date")


def supply_anomaly_detection(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    estimator: Estimator | None = None,
) -> DataFrame:
    """Train a supply anomaly classifier, score every reading with complete features, and write out the alerts."""
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    complete_readings = (
        supply_fact(raw).select(*_KEY_COLUMNS, *FEATURES, "is_anomaly").dropna()
    )
    dataset = complete_readings.withColumn(
        "is_test", in_test_set(TEST_FRACTION, "supply_id")
    )
    if raw.prepared("supply_records") is None:
        dataset = materialize(dataset)
    classifier = estimator or DecisionTreeClassifier(
        maxDepth=4, maxBins=_SPLIT_CANDIDATES, seed=SEED
    )
    model = fit_classifier(
        classifier, dataset.where("NOT is_test"), FEATURES, "is_anomaly", balanced=True
    )

    is_flagged = col("predicted_prob") >= ALERT_THRESHOLD
    scores = model.probability(dataset, "predicted_prob").select(
        *_KEY_COLUMNS,
        "supply_efficiency_pct",
        "hours_of_supply",
        "is_anomaly",
        "is_test",
        "predicted_prob",
        flag(is_flagged).alias("predicted_anomaly"),
    )
    scores = store.write_table(ANOMALY_SCORES, scores)
    metrics = scores.where("is_test").agg(
        *binary_measures(col("is_anomaly") == 1, is_flagged)
    )
    class_metrics = class_report(
        scores, col("is_test"), col("is_anomaly") == 1, is_flagged
    )
    alerts = scores.where(is_flagged).drop("is_anomaly", "is_test", "predicted_anomaly")
    run_concurrently(
        spark,
        partial(
            store.write_csv,
            "supply_anomaly_detection_metrics",
            evaluate_criteria(metrics, ACCEPTANCE_CRITERIA),
        ),
        partial(store.write_csv, "supply_anomaly_detection_classes", class_metrics),
        partial(store.write_csv, "supply_anomalies", alerts),
        partial(store.write_documents, "supply_anomalies", alerts, ["ward_id", "date"]),
    )
    return scores
