"""Executive scorecard with a water health score, rank and red/amber/green (RAG) status for each city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number, try_divide

from headworks.functions.encoding import threshold_label
from headworks.functions.numeric import clip, round_half_even, weighted_sum
from headworks.functions.water import deficit_ratio
from headworks.operators.aggregates import (
    mode_from_counts,
    mean_columns,
    weighted_count,
    weighted_total,
)
from headworks.operators.joins import join_dimension
from headworks.plans.warehouse.cleaning import WARD_ROWS, outage_events, supply_readings
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

# Litres per capita per day (LPCD) and daily supply hours score 100 at target; water loss scores 0 at WORST_NRW_PCT.
TARGET_LPCD = 135
TARGET_HOURS = 24
WORST_NRW_PCT = 60

SCORE_WEIGHTS = {
    "lpcd_score": 0.3,
    "deficit_score": 0.3,
    "nrw_score": 0.2,
    "hours_score": 0.2,
}
STATUS_THRESHOLDS = {"GREEN": 70, "AMBER": 50}

SERVICE_MEASURES = (
    "supply_efficiency_pct",
    "hours_of_supply",
    "nrw_pct",
    "supply_deficit_mld",
    "actual_supply_mld",
    "demand_mld",
)


def _outages_by_city(outages: DataFrame) -> DataFrame:
    by_cause = outages.groupBy("city_id", "cause").agg(
        F.sum(WARD_ROWS).alias("events"),
        weighted_total("duration_hours", WARD_ROWS).alias("hours"),
        weighted_count(col("duration_hours").isNotNull(), WARD_ROWS).alias("timed"),
        weighted_count(col("resolved") == 0, WARD_ROWS).alias("unresolved"),
    )
    return by_cause.groupBy("city_id").agg(
        weighted_count(col("cause").isNotNull(), "events").alias("total_events"),
        try_divide(F.sum("hours"), F.sum("timed")).alias("avg_duration_hrs"),
        F.sum("unresolved").alias("unresolved_count"),
        mode_from_counts("cause", "events").alias("top_cause"),
    )


def _clipped_ratio(column: str, denominator: float) -> Column:
    return clip(col(column) / denominator, 0.0, 1.0)


def health_scorecard(
    supply: DataFrame, outages: DataFrame, cities: DataFrame
) -> DataFrame:
    """Build one scorecard row per city with readings. Cities with a null score rank last and get RED status."""
    service_metrics = (
        supply.groupBy("city_id")
        .agg(*mean_columns(*SERVICE_MEASURES))
        .withColumnsRenamed(
            {
                "hours_of_supply": "avg_hours_supply_per_day",
                "demand_mld": "estimated_demand_mld",
            }
        )
    )
    enriched = join_dimension(
        service_metrics,
        cities,
        "city_id",
        "city_name",
        "state",
        "actual_lpcd",
        "metering_pct",
    )
    component_scores = {
        "lpcd_score": 100 * _clipped_ratio("actual_lpcd", TARGET_LPCD),
        "deficit_score": 100 * (1 - deficit_ratio("estimated_demand_mld")),
        "nrw_score": 100 * (1 - _clipped_ratio("nrw_pct", WORST_NRW_PCT)),
        "hours_score": 100 * _clipped_ratio("avg_hours_supply_per_day", TARGET_HOURS),
    }
    # An unpartitioned window is safe here because the data is already aggregated to one row per city.
    rank_window = Window.orderBy(desc_nulls_last("water_health_score"), "city_id")
    return (
        enriched.join(_outages_by_city(outages), "city_id", "left")
        .withColumns(component_scores)
        .withColumn(
            "water_health_score",
            round_half_even(weighted_sum(SCORE_WEIGHTS.items()), 2),
        )
        .withColumn("rank", row_number().over(rank_window))
        .withColumn(
            "rag_status",
            threshold_label("water_health_score", STATUS_THRESHOLDS, default="RED"),
        )
    )


def city_health_scorecard(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each city's score, rank and RAG status based on LPCD, deficit, water loss and hours of supply."""
    raw = RawTables(spark, input_dir)
    supply = supply_readings(raw["supply_records"], "city_id", *SERVICE_MEASURES)
    outages = outage_events(
        raw["supply_disruptions"], "city_id", "cause", "duration_hours", "resolved"
    )
    scorecard = health_scorecard(supply, outages, raw["cities"])
    return Store(spark, output_dir).publish(
        "city_health_scorecard", scorecard, order_by=["rank"], database=True
    )
