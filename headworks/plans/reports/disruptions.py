"""Outage reports by cause, severity and resolution action.

Each outage is counted once per affected ward, with its full totals repeated for each. To count each outage
only once, pass ``outage_events(..., per_ward=False)`` to these functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from headworks.functions.calendar import year_and_month
from headworks.operators.aggregates import (
    mode_from_counts,
    weighted_count,
    weighted_mean,
    weighted_total,
)
from headworks.operators.joins import join_dimension
from headworks.plans.warehouse.cleaning import WARD_ROWS, outage_events
from headworks.plans.warehouse.dimensions import CITY_MONTH
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

CAUSE_SUMMARY_DECIMALS = {"avg_duration_hours": 2, "resolved_rate_pct": 2}

_IMPACT_COLUMNS = (
    "cause",
    "duration_hours",
    "population_affected",
    "complaint_count",
    "resolved",
)


def _impact_aggregates() -> list[Column]:
    return [
        weighted_mean("duration_hours", WARD_ROWS).alias("avg_duration_hours"),
        weighted_total("population_affected", WARD_ROWS).alias(
            "total_population_affected"
        ),
        weighted_total("complaint_count", WARD_ROWS).alias("sum_complaint_count"),
    ]


def cause_summary(outages: DataFrame) -> DataFrame:
    """Aggregate impact and resolution rate by non-null cause. A null status counts as unresolved."""
    event_count = F.sum(WARD_ROWS)
    resolved_count = weighted_count(col("resolved") == 1, WARD_ROWS)
    by_cause = outages.where("cause IS NOT NULL").groupBy("cause")
    return by_cause.agg(
        *_impact_aggregates(),
        event_count.alias("total_events"),
        resolved_count.alias("resolved_count"),
        weighted_mean("estimated_supply_loss_mld", WARD_ROWS).alias(
            "avg_supply_loss_mld"
        ),
        (100 * resolved_count / event_count).alias("resolved_rate_pct"),
    )


def severity_counts(outages: DataFrame, cities: DataFrame) -> DataFrame:
    """Count outages by city, cause and severity, excluding rows with a null cause or severity."""
    classified = outages.where("cause IS NOT NULL AND severity IS NOT NULL")
    counts = classified.groupBy("city_id", "cause", "severity").agg(
        F.sum(WARD_ROWS).alias("event_count")
    )
    return join_dimension(counts, cities, "city_id", "city_name")


def most_common_action_by_cause(outages: DataFrame) -> DataFrame:
    """Return the most frequent resolution action per cause, matching on full text and breaking ties by sort order."""
    with_action = outages.where("cause IS NOT NULL AND resolution_action IS NOT NULL")
    action_counts = with_action.groupBy("cause", "resolution_action").agg(
        F.sum(WARD_ROWS).alias("uses")
    )
    return action_counts.groupBy("cause").agg(
        mode_from_counts("resolution_action", "uses").alias("best_practice_action"),
        F.max("uses").alias("times_used"),
    )


def monthly_summary(outages: DataFrame) -> DataFrame:
    """Aggregate outages by city, cause and start month."""
    with_month = outages.where("cause IS NOT NULL").withColumns(
        year_and_month("start_date")
    )
    return with_month.groupBy(*CITY_MONTH, "cause").agg(
        *_impact_aggregates(),
        F.sum(WARD_ROWS).alias("event_count"),
        weighted_mean("resolved", WARD_ROWS).alias("resolved_rate"),
    )


def disruption_cause_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise outage impact and resolution rate by cause, counting each outage once per affected ward."""
    raw = RawTables(spark, input_dir)
    summary = cause_summary(
        outage_events(
            raw["supply_disruptions"], *_IMPACT_COLUMNS, "estimated_supply_loss_mld"
        )
    )
    return Store(spark, output_dir).publish(
        "disruption_cause_summary", summary, decimals=CAUSE_SUMMARY_DECIMALS
    )


def disruption_event_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise outages by cause, counting each once to avoid double-counting population and complaints."""
    disruptions = RawTables(spark, input_dir)["supply_disruptions"]
    events = outage_events(
        disruptions, *_IMPACT_COLUMNS, "estimated_supply_loss_mld", per_ward=False
    )
    summary = cause_summary(events)
    return Store(spark, output_dir).publish(
        "disruption_event_summary", summary, decimals=CAUSE_SUMMARY_DECIMALS
    )


def disruption_severity_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count outages by city, cause and recorded severity."""
    raw = RawTables(spark, input_dir)
    outages = outage_events(raw["supply_disruptions"], "city_id", "cause", "severity")
    return Store(spark, output_dir).publish(
        "disruption_severity_counts", severity_counts(outages, raw["cities"])
    )


def disruption_best_practice(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the most frequent resolution action for each outage cause."""
    outages = outage_events(
        RawTables(spark, input_dir)["supply_disruptions"], "cause", "resolution_action"
    )
    return Store(spark, output_dir).publish(
        "disruption_best_practice", most_common_action_by_cause(outages)
    )


def disruption_monthly_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the control room's monthly outage summary by city and cause."""
    raw = RawTables(spark, input_dir)
    outages = outage_events(
        raw["supply_disruptions"], "city_id", "start_date", *_IMPACT_COLUMNS
    )
    return Store(spark, output_dir).publish(
        "disruption_monthly_summary", monthly_summary(outages), database=True
    )
