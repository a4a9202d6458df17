"""Demand model: backtesting, feature importance, and the 12-week forecast for each city."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    atan,
    coalesce,
    col,
    concat,
    count,
    element_at,
    expr,
    greatest,
    least,
    lit,
    size,
    try_divide,
    when,
)

from headworks.functions.forecasting import FORECAST_WEEKS, recursive_forecast
from headworks.functions.numeric import (
    array_mean,
    round_half_even,
    weighted_sum,
    zero_if_null,
)
from headworks.learning.boosting import (
    LINEAR,
    Forest,
    fit_forest,
    predict_forest,
    uses_trees,
)
from headworks.learning.estimators import (
    LAST_TRAINING_YEAR,
    fit_robust_regressor,
    huber_weight,
)
from headworks.learning.importance import rank_by_shapley_value, shapley_values
from headworks.learning.metrics import (
    null_unless_positive,
    evaluate_criteria,
    mape_pct,
    r2,
    rmse,
)
from headworks.operators.aggregates import latest_per_key
from headworks.plans.warehouse.facts import (
    LONG_ROLL_WEEKS,
    with_demand_history,
    with_rainfall,
)
from headworks.session import materialize
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

CITY_FORECAST = "city_demand_forecast"

TARGET = "estimated_demand_mld"
HISTORY_FEATURES = ("demand_lag_1w", "demand_lag_2w", "demand_roll_12w_avg")
WEATHER_FEATURES = ("rainfall_mm", "rain_3m_sum", "is_drought_year")
FEATURES = (*HISTORY_FEATURES, "seasonal_factor", *WEATHER_FEATURES)

MAX_MAPE_PCT = 10

# Huber threshold, as a fraction of a ward's baseline demand. Larger residuals, such as spikes and dropouts, are
# penalised linearly instead of quadratically.
_TYPICAL_RELATIVE_ERROR = 0.1


class ForecastRejectedError(RuntimeError):
    """Raised when the model's error on the test year is too high to publish its forecast."""


@dataclass(frozen=True)
class _DemandHistory:
    """A ward's lagged and rolling mean demand before the prediction week."""

    last_week: Column
    week_before: Column
    mean: Column

    @classmethod
    def recorded(cls) -> _DemandHistory:
        return cls(*map(col, HISTORY_FEATURES))

    @cached_property
    def level(self) -> Column:
        """The ward's baseline demand: the median of both lags and the rolling mean, or the mean if the median is 0."""
        lags = self.last_week, self.week_before
        median = greatest(least(*lags), least(greatest(*lags), self.mean))
        return when(median != 0, median).otherwise(self.mean)

    def relative(self, demand: Column) -> Column:
        return coalesce(try_divide(demand, self.level), lit(1.0))

    def _softened(self, demand: Column) -> Column:
        """Soft-clip relative demand to limit the leverage of spikes. The transform is monotonic and linear near 1."""
        return 1 + _TYPICAL_RELATIVE_ERROR * atan(
            (self.relative(demand) - 1) / _TYPICAL_RELATIVE_ERROR
        )

    def terms(self) -> list[Column]:
        """Return the seven transformed features used as model inputs."""
        return [
            *map(self._softened, (self.last_week, self.week_before, self.mean)),
            coalesce("seasonal_factor", lit(1.0)),
            *map(zero_if_null, WEATHER_FEATURES),
        ]


@dataclass(frozen=True)
class DemandModel:
    """A model of demand relative to the ward's baseline: boosted trees if ``forest`` is set, otherwise linear.

    Normalising by the baseline lets one model fit wards of any size, and makes the fit minimise percentage errors.
    """

    intercept: float = 0.0
    coefficients: tuple[float, ...] = ()
    forest: Forest | None = None

    def _demand_after(self, history: _DemandHistory) -> Column:
        if self.forest:
            relative_demand = predict_forest([self.forest], lit(0), history.terms())
        else:
            relative_demand = self.intercept + weighted_sum(
                zip(history.terms(), self.coefficients)
            )
        return greatest(history.level * relative_demand, lit(0.0))

    def predict(self, examples: DataFrame, name: str) -> DataFrame:
        """Add the predicted demand as column ``name``. Predictions are never null or negative."""
        return examples.withColumn(name, self._demand_after(_DemandHistory.recorded()))

    def forecast(self, roll_mean: bool = False) -> Column:
        """Return an array of recursive weekly forecasts. Predictions feed back as lags; other features stay constant.

        Holding the 12-week mean constant flattens the forecast after a few weeks. With ``roll_mean``, each prediction
        replaces one week in that mean.
        """

        def predict_next_week(series: Column) -> Column:
            mean = col("demand_roll_12w_avg")
            if roll_mean:
                predictions = F.slice(series, 3, FORECAST_WEEKS)
                mean = array_mean(
                    concat(
                        array_repeat(mean, LONG_ROLL_WEEKS - size(predictions)),
                        predictions,
                    )
                )
            return self._demand_after(
                _DemandHistory(element_at(series, -1), element_at(series, -2), mean)
            )

        return recursive_forecast(
            array("demand_lag_2w", "demand_lag_1w"), predict_next_week
        )


def fit_demand(examples: DataFrame, learner: str = LINEAR) -> DemandModel:
    """Fit the model to the actual demand of all examples. Huber weights limit the influence of faulty readings."""
    history = _DemandHistory.recorded()
    terms = {f"term_{i}": term for i, term in enumerate(history.terms())}
    train_df = examples.withColumns(
        {**terms, "relative": history.relative(col(TARGET))}
    )
    if uses_trees(learner):
        weight = huber_weight(col("relative") - 1, _TYPICAL_RELATIVE_ERROR)
        return DemandModel(forest=fit_forest(train_df, list(terms), "relative", weight))
    least_squares = LinearRegression(solver="normal", regParam=1e-6)
    fitted = fit_robust_regressor(
        least_squares,
        train_df,
        list(terms),
        "relative",
        _TYPICAL_RELATIVE_ERROR,
        lit(1.0),
    ).fitted
    return DemandModel(fitted.intercept, tuple(fitted.coefficients.toArray().tolist()))


def build_demand_examples(raw: RawTables) -> DataFrame:
    """Return deduplicated, non-null demand estimates with the model's features, backed by materialized data."""
    has_target = col(TARGET).isNotNull()
    columns = ("demand_id", "ward_id", "city_id", "date", "year", TARGET, *FEATURES)
    if (fact := raw.prepared("daily_demand")) is not None:
        return fact.where(has_target).select(*columns)
    labelled_df = with_demand_history(raw["daily_demand"]).where(has_target)
    return materialize(
        with_rainfall(labelled_df, raw["rainfall_data"]).select(*columns)
    )


def backtest(model: DemandModel, examples: DataFrame) -> DataFrame:
    """Return each example's actual demand, naive forecast (last week's demand) and model prediction."""
    return model.predict(examples, "predicted_mld").select(
        "demand_id",
        "ward_id",
        "city_id",
        "date",
        col(TARGET).alias("actual_mld"),
        col("demand_lag_1w").alias("naive_mld"),
        "predicted_mld",
    )


def forecast_by_city(
    model: DemandModel, examples: DataFrame, roll_mean: bool = False
) -> DataFrame:
    """Forecast each ward from its latest example, regardless of age, and sum the forecasts by city."""
    ward_forecasts = latest_per_key(
        examples, ["ward_id"], ["date", "demand_id"]
    ).withColumn("weeks", model.forecast(roll_mean))
    weekly_totals = (
        round_half_even(expr(f"sum(weeks[{i}])"), 2).alias(f"week_{i + 1}")
        for i in range(FORECAST_WEEKS)
    )
    return ward_forecasts.groupBy("city_id").agg(
        count("*").alias("n_wards"), *weekly_totals
    )


def _train(
    raw: RawTables, last_training_year: int, learner: str
) -> tuple[DemandModel, DataFrame, DataFrame]:
    """Return the fitted model, all examples, and the test-year examples."""
    examples = build_demand_examples(raw)
    model = fit_demand(examples.where(col("year") <= last_training_year), learner)
    return model, examples, examples.where(col("year") == last_training_year + 1)


def _publish_metrics(store: Store, job_name: str, predictions: DataFrame) -> None:
    metrics = predictions.agg(
        count("*").alias("n"),
        mape_pct(null_unless_positive("actual_mld"), "predicted_mld").alias("mape_pct"),
        rmse("actual_mld", "predicted_mld").alias("rmse"),
        r2("actual_mld", "predicted_mld").alias("r2"),
        mape_pct(null_unless_positive("actual_mld"), "naive_mld").alias(
            "baseline_mape_pct"
        ),
    )
    store.publish(
        f"{job_name}_metrics",
        evaluate_criteria(metrics, {"mape_pct": f"< {MAX_MAPE_PCT}"}),
    )


def get_last_rejection_reason(store: Store) -> str | None:
    """Return the reason the latest forecast was rejected, or None if it was accepted or no forecast has run."""
    metrics = store.read_table(f"{CITY_FORECAST}_metrics")
    failure = (
        None
        if metrics is None
        else metrics.where("NOT met AND value IS NOT NULL").first()
    )
    return (
        f"{failure.metric} is {failure.value:.2f}, but must be {failure.criterion}"
        if failure
        else None
    )


def city_demand_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
    learner: str = LINEAR,
) -> DataFrame:
    """Forecast every city's daily water demand for each of the next 12 weeks.

    The model is first backtested on the year after training. If its MAPE is 10% or more, the job fails
    and the previous forecast stays in place.
    """
    store = Store(spark, output_dir)
    model, examples, test_df = _train(
        RawTables(spark, input_dir), last_training_year, learner
    )
    _publish_metrics(store, CITY_FORECAST, backtest(model, test_df))
    if reason := get_last_rejection_reason(store):
        raise ForecastRejectedError(reason)
    return store.publish(CITY_FORECAST, forecast_by_city(model, examples))


def demand_model_holdout(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
    learner: str = LINEAR,
) -> DataFrame:
    """Backtest the demand model on each record of the year after training, against a naive last-week forecast."""
    model, _, test_df = _train(RawTables(spark, input_dir), last_training_year, learner)
    store = Store(spark, output_dir)
    predictions = store.write_table("demand_model_holdout", backtest(model, test_df))
    _publish_metrics(store, "demand_model_holdout", predictions)
    return predictions


def demand_feature_importance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
    learner: str = LINEAR,
) -> DataFrame:
    """Rank the demand model's seven features by the magnitude of their Shapley values (in mld) on the test year."""
    model, _, test_df = _train(RawTables(spark, input_dir), last_training_year, learner)
    ranking = rank_by_shapley_value(
        shapley_values(test_df, model.predict, FEATURES, "demand_id"), FEATURES
    )
    return Store(spark, output_dir).publish(
        "demand_feature_importance", ranking, order_by=["rank"]
    )
