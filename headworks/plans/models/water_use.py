"""Forecasts of litres per capita per day (LPCD) by ward type, and alerts on equity gaps between ward types."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    element_at,
    greatest,
    least,
    lit,
    log1p,
    try_divide,
    when,
)

from headworks.functions import calendar
from headworks.functions.forecasting import explode_forecast, recursive_forecast
from headworks.functions.numeric import (
    flag,
    round_half_even,
    round_columns,
    zero_if_null,
)
from headworks.functions.water import EQUITY_GAP_LPCD, RESIDENTIAL, SLUM, cap_reading
from headworks.learning.boosting import LINEAR, fit_forests_by_group, uses_trees
from headworks.learning.estimators import LAST_TRAINING_YEAR
from headworks.learning.grouped import GroupModels, fit_linear_by_group
from headworks.learning.metrics import null_unless_positive, mape_pct
from headworks.operators.aggregates import latest_per_key, union_all
from headworks.operators.joins import broadcast_if_small, join_dimension, salted_join
from headworks.operators.medians import median_per_key
from headworks.plans.warehouse.dimensions import filter_wards_by_type
from headworks.plans.warehouse.facts import (
    ward_timelines,
    with_demand_history,
    with_rainfall,
)
from headworks.session import run_concurrently, materialize
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

TARGET = "lpcd_used"
MIN_TRAINING_ROWS = 50


def _scaled_features(last_week: Column, two_weeks_ago: Column) -> list[Column]:
    """Encode the eight features for the linear models, scaled so that nulls can be imputed with a neutral 0.

    Each lag is normalized as ``lag / (|lag| + |rolling mean|)``. This is monotonic and bounded, so predictions cannot
    diverge on a faulty reading or in later forecast steps, where LPCD predictions replace lags measured in MLD.
    """
    rolling_mean = col("demand_roll_4w_avg")
    features = [
        *(
            try_divide(lag, F.abs(lag) + F.abs(rolling_mean)) - 0.5
            for lag in (last_week, two_weeks_ago)
        ),
        log1p(F.abs(rolling_mean)),
        col("is_festival_month"),
        col("covid_adjustment"),
        *(flag(col("season") == code) for code in list(calendar.SEASON_NAMES)[1:]),
        col("rainfall_mm"),
        col("seasonal_factor") - 1,
    ]
    return [zero_if_null(feature) for feature in features]


def _predicted_use(
    models: GroupModels, last_week: Column, two_weeks_ago: Column
) -> Column:
    """Predict LPCD, clipped to the training range. Rows must already be joined to their ward type's model."""
    return least(
        greatest(models.output(_scaled_features(last_week, two_weeks_ago)), "lowest"),
        "highest",
    )


def use_examples(raw: RawTables, wards: DataFrame) -> DataFrame:
    """Return deduplicated demand estimates for ``wards``, with ward type, model features and previous LPCD."""
    estimates = raw["daily_demand"]
    timelines = ward_timelines(estimates, "demand_id")
    if (fact := raw.prepared("daily_demand")) is not None:
        without_ward_type = fact.drop("ward_type")
        history = timelines.look_back(
            without_ward_type,
            1,
            lambda window: {"naive_lpcd": F.lag(TARGET).over(window)},
        )
    else:
        history = with_demand_history(
            estimates, timelines, naive_lpcd=cap_reading(TARGET)
        )
        history = with_rainfall(history, raw["rainfall_data"])
    return _select_example_columns(
        salted_join(history, wards, timelines.hot, "demand_id", "inner"), "naive_lpcd"
    )


def _select_example_columns(estimates: DataFrame, *extra_cols: str) -> DataFrame:
    return estimates.select(
        "ward_type",
        "demand_id",
        "ward_id",
        "city_id",
        *extra_cols,
        "date",
        "year",
        TARGET,
        "demand_lag_1w",
        "demand_lag_2w",
        "demand_roll_4w_avg",
        calendar.is_festival_month("month").alias("is_festival_month"),
        "covid_adjustment",
        calendar.season("month").alias("season"),
        "rainfall_mm",
        "seasonal_factor",
    )


def fit_by_ward_type(train_df: DataFrame, learner: str = LINEAR) -> GroupModels:
    """Fit a model for each ward type with enough training rows.

    Null targets are imputed with the ward type's median. The model table includes ``n_train`` and the target range.
    """
    target_stats = train_df.groupBy("ward_type").agg(
        count("*").alias("n_train"),
        F.min(TARGET).alias("lowest"),
        F.max(TARGET).alias("highest"),
    )
    medians = median_per_key(train_df, "ward_type", TARGET)
    eligible_types = materialize(
        target_stats.where(col("n_train") >= MIN_TRAINING_ROWS).join(
            medians, "ward_type"
        )
    )
    features = {
        f"term_{i}": feature
        for i, feature in enumerate(
            _scaled_features(col("demand_lag_1w"), col("demand_lag_2w"))
        )
    }
    features_df = train_df.join(broadcast_if_small(eligible_types), "ward_type")
    features_df = features_df.withColumns(
        {**features, TARGET: coalesce(TARGET, "median")}
    )
    fit = fit_forests_by_group if uses_trees(learner) else fit_linear_by_group
    models = fit(features_df, ["ward_type"], list(features), TARGET)
    return replace(
        models,
        table=materialize(
            eligible_types.drop("median").join(models.table, "ward_type")
        ),
    )


def forecast_use(models: GroupModels, examples: DataFrame) -> DataFrame:
    """Recursively forecast each modelled ward type from its latest row, holding non-lag features constant."""
    latest = latest_per_key(examples, ["ward_type"], ["date", "demand_id"]).join(
        models.table, "ward_type"
    )
    weekly_predictions = recursive_forecast(
        array("demand_lag_2w", "demand_lag_1w"),
        lambda series: _predicted_use(
            models, element_at(series, -1), element_at(series, -2)
        ),
    )
    forecast = latest.select(
        "ward_type", "n_train", explode_forecast(weekly_predictions, "lpcd_forecast")
    )
    return round_columns(
        forecast.select("ward_type", "forecast_week", "n_train", "lpcd_forecast"), 2
    )


def build_test_examples(examples: DataFrame, year: int) -> DataFrame:
    """Return the examples for ``year`` with ``actual_lpcd``, imputing nulls with that year's median per ward type."""
    test_df = examples.where(col("year") == year)
    medians = broadcast_if_small(
        materialize(median_per_key(test_df, "ward_type", TARGET))
    )
    return join_dimension(test_df, medians, "ward_type", "median").withColumn(
        "actual_lpcd", coalesce(TARGET, "median")
    )


def predict_use(models: GroupModels, examples: DataFrame, name: str) -> DataFrame:
    """Add a one-step-ahead prediction as column ``name``. Rows whose ward type has no model are dropped."""
    prediction = _predicted_use(models, col("demand_lag_1w"), col("demand_lag_2w"))
    return examples.join(broadcast_if_small(models.table), "ward_type").select(
        *examples.columns, prediction.alias(name)
    )


def _with_naive_baseline(
    predictions: DataFrame, examples: DataFrame, year: int
) -> DataFrame:
    """Add ``naive_lpcd`` to the predictions for ``year``. From earlier years, only each ward's last row is shuffled."""
    timelines = ward_timelines(examples, "demand_id")
    in_year = col("year").eqNullSafe(year)
    other_years = examples.where(~in_year).select(
        "ward_id", *timelines.order, "year", TARGET
    )
    is_earlier = coalesce(
        col("date") < examples.where(in_year).agg(F.min("date")).first()[0], lit(False)
    )
    lookback_rows = latest_per_key(
        other_years.where(is_earlier), ["ward_id"], timelines.order
    )
    scored = predictions.select(
        *other_years.columns, "ward_type", "actual_lpcd", "predicted_lpcd"
    )
    combined = union_all([scored, lookback_rows, other_years.where(~is_earlier)])
    return timelines.look_back(
        combined, 1, lambda window: {"naive_lpcd": F.lag(TARGET).over(window)}
    ).where(in_year)


def evaluate_by_ward_type(
    models: GroupModels, examples: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compute model and naive (previous value) baseline MAPE for every ward type, flagging skipped types."""
    actual = null_unless_positive("actual_lpcd")
    metrics = predictions.groupBy("ward_type").agg(
        count(actual).alias("n_tested"),
        mape_pct(actual, "predicted_lpcd").alias("mape_pct"),
        mape_pct(actual, "naive_lpcd").alias("baseline_mape_pct"),
    )
    ward_types = join_dimension(
        examples.select("ward_type").distinct(), models.table, "ward_type", "n_train"
    )
    ward_types = ward_types.select(
        "ward_type", col("n_train").isNull().alias("is_skipped")
    )
    return join_dimension(
        ward_types, metrics, "ward_type", *metrics.columns[1:], defaults={"n_tested": 0}
    )


def equity_alerts(forecast: DataFrame) -> DataFrame:
    """Compute the weekly forecast gap between residential and slum wards. Empty if either has no forecast."""
    slum, residential = (
        F.max(when(col("ward_type") == ward_type, col("lpcd_forecast")))
        for ward_type in (SLUM, RESIDENTIAL)
    )
    weekly_gaps = forecast.groupBy(col("forecast_week").alias("week")).agg(
        slum.alias("slum_lpcd"),
        residential.alias("residential_lpcd"),
        round_half_even(residential - slum, 2).alias("gap"),
    )
    return weekly_gaps.where("gap IS NOT NULL").withColumn(
        "is_alert", col("gap") > EQUITY_GAP_LPCD
    )


def lpcd_forecast_by_ward_type(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
    learner: str = LINEAR,
) -> DataFrame:
    """Forecast LPCD for 12 weeks, with one model for each ward type that has enough history."""
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    if (fact := raw.prepared("daily_demand")) is not None:
        examples = _select_example_columns(fact.where(col("ward_type") != ""))
    else:
        examples = materialize(use_examples(raw, filter_wards_by_type(raw["wards"])))
    models = fit_by_ward_type(
        examples.where(col("year") <= last_training_year), learner
    )
    predictions = predict_use(
        models, build_test_examples(examples, last_training_year + 1), "predicted_lpcd"
    )
    if fact is not None:
        predictions = _with_naive_baseline(
            predictions, examples, last_training_year + 1
        )
    metrics = evaluate_by_ward_type(models, examples, predictions)
    forecast, _ = run_concurrently(
        spark,
        partial(
            store.publish,
            "lpcd_forecast_by_ward_type",
            forecast_use(models, examples),
            database=True,
        ),
        partial(store.write_csv, "lpcd_forecast_by_ward_type_metrics", metrics),
    )
    return forecast


def lpcd_model_holdout(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
    learner: str = LINEAR,
) -> DataFrame:
    """Backtest each ward type's LPCD model at row level, using the ward's previous value as a naive baseline.

    Exported metrics only cover rows that have a previous value, so that model and baseline are comparable.
    """
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    examples = materialize(use_examples(raw, filter_wards_by_type(raw["wards"])))
    models = fit_by_ward_type(
        examples.where(col("year") <= last_training_year), learner
    )
    predictions = predict_use(
        models, build_test_examples(examples, last_training_year + 1), "predicted_lpcd"
    )
    output_cols = (
        "demand_id",
        "ward_id",
        "city_id",
        "date",
        "ward_type",
        "actual_lpcd",
        "naive_lpcd",
        "predicted_lpcd",
    )
    predictions = store.write_table(
        "lpcd_model_holdout", predictions.select(*output_cols)
    )
    with_baseline = predictions.dropna(subset="naive_lpcd")
    store.write_csv(
        "lpcd_model_holdout_metrics",
        evaluate_by_ward_type(models, examples, with_baseline),
    )
    return predictions


def lpcd_equity_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
    learner: str = LINEAR,
) -> DataFrame:
    """Alert on weeks in which the residential forecast exceeds the slum forecast by more than 80 LPCD.

    All twelve weeks are returned. Alert weeks are exported if there are any, or to clear previously exported alerts.
    """
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    examples = materialize(
        use_examples(raw, filter_wards_by_type(raw["wards"], SLUM, RESIDENTIAL))
    )
    models = fit_by_ward_type(
        examples.where(col("year") <= last_training_year), learner
    )
    weekly_gaps = store.write_table(
        "lpcd_equity_alerts", equity_alerts(forecast_use(models, examples))
    )
    alerts = weekly_gaps.where("is_alert").drop("is_alert")
    if store.revisions("csv", "lpcd_equity_alerts").current() or not alerts.isEmpty():
        store.write_csv(
            "lpcd_equity_alerts", round_columns(alerts, 1), order_by=["week"]
        )
    return weekly_gaps
