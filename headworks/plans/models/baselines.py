"""Naive and rule-based baselines. A model is only worth running if it outperforms them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, element_at, lag, lit, reverse

from headworks.functions import water
from headworks.functions.forecasting import explode_forecast, recursive_forecast
from headworks.functions.numeric import array_mean, flag
from headworks.learning.metrics import (
    class_measures,
    regression_measures,
    roc_auc,
    threshold_sweep,
)
from headworks.operators.aggregates import collect_recent_rows, with_scopes
from headworks.plans.models.demand import MAX_MAPE_PCT, TARGET
from headworks.plans.models.tankers import MIN_PRECISION
from headworks.plans.warehouse.cleaning import demand_estimates, supply_readings
from headworks.plans.warehouse.facts import SHORT_ROLL_WEEKS, ward_timelines
from headworks.sources.raw import RawTables

SHORTFALL_THRESHOLDS_PCT = range(5, 95, 5)
DEFAULT_SHORTFALL_PCT = 50


def naive_forecast_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate a naive demand forecast (the previous week's value) by city and year."""
    demand = RawTables(spark, input_dir)["daily_demand"]
    lagged = ward_timelines(demand, "demand_id").look_back(
        demand, 1, lambda window: {"last_week": lag(TARGET).over(window)}
    )
    predictions = lagged.dropna(subset=[TARGET, "last_week"])
    metrics = predictions.groupBy("city_id", "year").agg(
        *regression_measures(TARGET, "last_week")
    )
    return metrics.withColumn(
        "criterion_met", coalesce(col("mape_pct") < MAX_MAPE_PCT, lit(False))
    )


def demand_baseline_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Forecast each city's demand for 12 weeks by recursively applying each ward's four-week rolling mean."""

    def rolling_mean(series: Column) -> Column:
        return array_mean(F.slice(reverse(series), 1, SHORT_ROLL_WEEKS))

    non_null_demand = RawTables(spark, input_dir)["daily_demand"].where(
        col(TARGET).isNotNull()
    )
    estimates = demand_estimates(
        non_null_demand, "ward_id", "city_id", "date", TARGET, by_ward=True
    )
    ward_history = collect_recent_rows(
        estimates, "ward_id", ["date", "demand_id"], SHORT_ROLL_WEEKS
    )
    ward_forecasts = ward_history.select(
        element_at("recent.city_id", -1).alias("city_id"),
        explode_forecast(
            recursive_forecast(col("recent")[TARGET], rolling_mean), "forecast_mld"
        ),
    )
    return ward_forecasts.groupBy("city_id", "forecast_week").agg(
        count("*").alias("n_wards"), F.sum("forecast_mld").alias("forecast_mld")
    )


def _labelled_readings(raw: RawTables, score_column: str) -> DataFrame:
    labelled = raw["supply_records"].where(
        f"is_tanker_supplement IS NOT NULL AND {score_column} IS NOT NULL"
    )
    return supply_readings(labelled, "city_id", "is_tanker_supplement", score_column)


def _is_tanker_supplement() -> Column:
    return col("is_tanker_supplement") == 1


def tanker_rule_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-class metrics for predicting tanker use from the business rules alone."""
    raw = RawTables(spark, input_dir)
    rule_columns = (
        "supply_deficit_mld",
        "hours_of_supply",
        "supply_efficiency_pct",
        "demand_mld",
    )
    labelled = raw["supply_records"].where("is_tanker_supplement IS NOT NULL")
    slum_flags = raw["wards"].select("ward_id", "has_slum_pocket")
    readings = supply_readings(
        labelled,
        "ward_id",
        "is_tanker_supplement",
        *rule_columns,
        ward_details=slum_flags,
    )
    scored = readings.withColumn(
        "rule_fired",
        flag(water.meets_tanker_rule("demand_mld", col("has_slum_pocket"))),
    )
    class_metrics = class_measures(
        scored, "is_tanker_supplement", "rule_fired", classes=2
    )
    return class_metrics.withColumn(
        "criterion_met", col("precision_score") > MIN_PRECISION
    )


def tanker_score_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the raw supply deficit as a predictor of tanker use, overall and per city."""
    readings = _labelled_readings(RawTables(spark, input_dir), "supply_deficit_mld")
    scoped = with_scopes(readings, "city", "city_id", even_if_empty=True)
    return roc_auc(scoped, _is_tanker_supplement(), "supply_deficit_mld", by="scope")


def tanker_threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each city's highest shortfall threshold, in percent, that achieves 80% recall on tanker use."""
    readings = _labelled_readings(RawTables(spark, input_dir), "supply_efficiency_pct")
    # Offset the thresholds by 100 instead of scoring 100 - efficiency, which would introduce rounding error.
    sweep_results = threshold_sweep(
        readings,
        "city_id",
        _is_tanker_supplement(),
        score=-col("supply_efficiency_pct"),
        thresholds=[shortfall - 100 for shortfall in SHORTFALL_THRESHOLDS_PCT],
        fallback=DEFAULT_SHORTFALL_PCT - 100,
    )
    return sweep_results.withColumn(
        "threshold", col("threshold") + 100
    ).withColumnRenamed("threshold", "threshold_pct")
