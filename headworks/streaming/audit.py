"""Append-only compliance audit log of supply disruptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from headworks.operators.aggregates import weighted_count
from headworks.plans.warehouse.archives import AUDIT_COLUMNS, with_audit_metadata
from headworks.plans.warehouse.facts import disruption_fact
from headworks.streaming.feed import Feed


def summarize_unresolved_by_city(audit_log: DataFrame) -> DataFrame:
    """Count total and unresolved records and events per city, and find the oldest unresolved start date."""
    events = audit_log.groupBy(
        "city_id", "disruption_id", "resolved", "start_date"
    ).count()
    is_unresolved = col("resolved") == 0
    return events.groupBy("city_id").agg(
        F.sum("count").alias("audit_records"),
        weighted_count(is_unresolved, "count").alias("unresolved_records"),
        count("*").alias("event_count"),
        count_if(is_unresolved).alias("unresolved_events"),
        F.min(when(is_unresolved, col("start_date"))).alias("oldest_unresolved"),
    )


def stream_disruption_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append one audit record per new disruption and ward, and summarize unresolved events by city."""
    job = Feed(spark, "disruption_audit", input_dir, output_dir)
    disruptions = job.thin_copies(
        job.arrivals("supply_disruptions"), "supply_disruptions"
    )
    records = disruption_fact(disruptions).select(
        "disruption_id", "ward_id", *AUDIT_COLUMNS
    )
    return summarize_unresolved_by_city(job.append(with_audit_metadata(records)))
