"""Deficit severity classification for supply readings, with prediction confidence.

The label is derived from the deficit, which is also a feature (target leakage). As with the anomaly model, high
scores only show that the model has learned the labelling rule.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position

from headworks.functions.encoding import ordinal_label
from headworks.functions.numeric import round_half_even
from headworks.learning.estimators import PROBABILITY_DECIMALS, Model, fit_classifier
from headworks.learning.metrics import class_measures
from headworks.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    join_dimension,
)
from headworks.operators.sampling import SEED, in_test_set
from headworks.plans.warehouse.archives import SEVERITY_PREDICTIONS
from headworks.plans.warehouse.dimensions import ward_dimension
from headworks.plans.warehouse.facts import supply_fact, ward_timelines
from headworks.session import run_concurrently, materialize
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

WARD_FEATURES = ("ward_type_encoded", "has_slum_pocket")
FEATURES = (
    "supply_efficiency_pct",
    "deficit_roll_4w_avg",
    "nrw_vs_benchmark",
    "hours_of_supply",
    "supply_deficit_mld",
    *WARD_FEATURES,
)
LABEL = "deficit_severity"
TEST_FRACTION = 0.2

# Class names used in the predictions, ordered by class index.
CLASS_NAMES = ("None", "Low", "Medium", "High")


def classify(model: Model, examples: DataFrame) -> DataFrame:
    """Add the predicted class, its probability and its name."""
    confidence = array_max("_chances")
    predicted_class = (array_position("_chances", confidence) - 1).cast("int")
    predictions = model.class_probabilities(examples, "_chances").withColumns(
        {
            "predicted_severity": predicted_class,
            "severity_probability": round_half_even(confidence, PROBABILITY_DECIMALS),
        }
    )
    return predictions.withColumn(
        "severity_label", ordinal_label("predicted_severity", CLASS_NAMES)
    ).drop("_chances")


def deficit_severity_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    estimator: Estimator | None = None,
) -> DataFrame:
    """Classify each reading's deficit as none, low, medium or high, skipping readings with null features."""
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    timelines = ward_timelines(raw["supply_records"], "supply_id")
    fact = supply_fact(raw, timelines)
    wards = ward_dimension(raw["wards"]).select("ward_id", *WARD_FEATURES)
    readings = join_dimension(
        fact,
        broadcast_if_small(wards),
        "ward_id",
        *WARD_FEATURES,
        hot=timelines.hot,
        row_id="supply_id",
    )
    complete_readings = readings.select(
        "supply_id", "ward_id", "city_id", "date", *FEATURES, LABEL
    ).dropna()
    examples = complete_readings.withColumn(
        "is_test", in_test_set(TEST_FRACTION, "supply_id")
    )
    # Materializing is only worth the cost when every pass would otherwise shuffle the readings.
    if raw.prepared("supply_records") is None or not is_broadcastable(wards):
        examples = materialize(examples)
    classifier = estimator or DecisionTreeClassifier(maxDepth=4, maxBins=128, seed=SEED)
    train_df = examples.where("NOT is_test")
    model = fit_classifier(
        classifier, train_df, FEATURES, LABEL, classes=len(CLASS_NAMES), balanced=True
    )

    predictions = store.write_table(SEVERITY_PREDICTIONS, classify(model, examples))
    metrics = class_measures(
        predictions.where("is_test"), LABEL, "predicted_severity", len(CLASS_NAMES)
    )
    documents = predictions.drop(*FEATURES, LABEL, "is_test")
    run_concurrently(
        spark,
        partial(store.write_csv, "deficit_severity_classifier_metrics", metrics),
        partial(store.write_csv, SEVERITY_PREDICTIONS, predictions, gzipped=True),
        partial(
            store.write_documents, SEVERITY_PREDICTIONS, documents, ["severity_label"]
        ),
    )
    return predictions.drop("date", *FEATURES)
