"""Class imbalance handling for supply readings: class weights, stratified folds and oversampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headworks.functions import water
from headworks.functions.numeric import flag
from headworks.learning.oversampling import generate_smote_rows
from headworks.operators.sampling import compute_class_balance, assign_stratified_folds
from headworks.plans.warehouse.cleaning import supply_readings
from headworks.plans.warehouse.facts import with_supply_targets
from headworks.session import materialize
from headworks.sources.raw import RawTables

TARGETS = ("has_deficit", "is_anomaly", "deficit_severity")
TEST_FRACTION = 0.2
NUM_FOLDS = 5
OVERSAMPLED_FEATURES = (
    "supply_efficiency_pct",
    "hours_of_supply",
    "nrw_pct",
    "actual_supply_mld",
)


def supply_class_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute class counts and balanced class weights for the three supply targets."""
    records = RawTables(spark, input_dir)["supply_records"]
    readings = supply_readings(with_supply_targets(records), *TARGETS)
    return compute_class_balance(
        readings.unpivot([], list(TARGETS), "target", "class_value"),
        "class_value",
        ["target"],
    )


def supply_stratified_folds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split the readings into a test set and five folds, stratified by deficit severity."""
    valid_records = RawTables(spark, input_dir)["supply_records"].where(
        "supply_deficit_mld IS NOT NULL"
    )
    labelled = supply_readings(
        valid_records.withColumn("deficit_severity", water.deficit_severity()),
        "deficit_severity",
    )
    return assign_stratified_folds(
        materialize(labelled), "deficit_severity", "supply_id", NUM_FOLDS, TEST_FRACTION
    )


def anomaly_oversampling(spark: SparkSession, input_dir: str) -> DataFrame:
    """Generate synthetic readings with SMOTE to balance the normal and anomalous classes."""
    readings = supply_readings(
        RawTables(spark, input_dir)["supply_records"], *OVERSAMPLED_FEATURES
    ).dropna()
    labelled = readings.withColumn("is_anomaly", flag(water.is_anomaly()))
    return generate_smote_rows(
        labelled, "supply_id", OVERSAMPLED_FEATURES, "is_anomaly"
    )
