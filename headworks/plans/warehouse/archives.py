"""Export facts as denormalized JSON documents: two archives and the compliance log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit

from headworks.functions.calendar import format_date
from headworks.operators.aggregates import latest_per_key
from headworks.operators.joins import join_dimension
from headworks.plans.warehouse.facts import (
    demand_fact,
    outage_fact,
    supply_fact,
    ward_timelines,
)
from headworks.session import run_concurrently
from headworks.sources.raw import RawTables, empty_table
from headworks.sources.store import Store

SEVERITY_PREDICTIONS = "deficit_severity_predictions"
_PREDICTION_SCHEMA = "supply_id string, ward_id string, date date, severity_label string, severity_probability double"

# Outage columns included in each audit record.
AUDIT_COLUMNS = (
    "cause",
    "severity",
    "resolved",
    "resolution_action",
    "complaint_count",
    "population_affected",
    "estimated_supply_loss_mld",
    "start_date",
    "city_id",
    "year",
)


def with_audit_metadata(records: DataFrame) -> DataFrame:
    """Mark records as immutable version 1, with the ingestion timestamp of this run or micro-batch."""
    metadata = {
        "version": lit(1),
        "immutable": lit(True),
        "ingested_at": current_timestamp(),
    }
    return records.withColumns(metadata)


def labelled_supply_fact(raw: RawTables, predictions: DataFrame) -> DataFrame:
    """Return the supply fact joined to each ward's latest severity prediction, with nulls if there is none."""
    timelines = ward_timelines(raw["supply_records"], "supply_id")
    latest = latest_per_key(predictions, ["ward_id"], timelines.order)
    label_columns = ("severity_label", "severity_probability")
    return join_dimension(
        supply_fact(raw, timelines),
        latest,
        "ward_id",
        *label_columns,
        hot=timelines.hot,
        row_id="supply_id",
    )


def _write_archive(
    store: Store, name: str, df: DataFrame, date_column: str, *sort_by: str
) -> DataFrame:
    """Overwrite a document collection, formatting dates as strings, and read it back."""
    documents = df.withColumn(date_column, format_date(date_column))
    store.write_documents(name, documents, [*sort_by, date_column])
    return store.read_documents(name, documents.schema)


def demand_archive(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the full demand fact, partitioned by city and sorted by date, and return the main document fields."""
    fact = demand_fact(RawTables(spark, input_dir))
    return _write_archive(
        Store(spark, output_dir), "demand_archive", fact, "date"
    ).select(
        "demand_id",
        "ward_id",
        "city_id",
        "date",
        "city_name",
        "ward_type",
        "estimated_demand_mld",
        "lpcd_used",
        "pipe_age_years",
        "rainfall_mm",
    )


def supply_archive(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the full supply fact, partitioned by city and sorted by ward, and return the main document fields.

    If the severity classifier has written predictions to the same output directory, each document embeds the
    latest prediction for its ward.
    """
    store = Store(spark, output_dir)
    predictions = store.read_table(SEVERITY_PREDICTIONS, _PREDICTION_SCHEMA)
    if predictions is None:
        predictions = empty_table(spark, _PREDICTION_SCHEMA)
    labelled = labelled_supply_fact(RawTables(spark, input_dir), predictions)
    return _write_archive(store, "supply_archive", labelled, "date", "ward_id").select(
        "supply_id",
        "ward_id",
        "city_id",
        "date",
        "supply_deficit_mld",
        "nrw_vs_benchmark",
        "severity_label",
        "severity_probability",
    )


def disruption_audit_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a timestamped audit record for each outage and affected ward, and report the unresolved count.

    The log is partitioned by city and sorted by start date, then read back and returned.
    """
    store = Store(spark, output_dir)
    records = outage_fact(RawTables(spark, input_dir)).select(*AUDIT_COLUMNS)
    audit_log = _write_archive(
        store, "disruption_audit_log", with_audit_metadata(records), "start_date"
    )
    summary = audit_log.agg(
        count("*").alias("records"), count_if(col("resolved") == 0).alias("unresolved")
    )
    run_concurrently(
        spark,
        partial(
            store.write_csv, "disruption_audit_log", audit_log.select(*AUDIT_COLUMNS)
        ),
        partial(store.write_csv, "disruption_audit_summary", summary),
    )
    return audit_log
