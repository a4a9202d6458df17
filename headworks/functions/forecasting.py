"""Recursive multi-step forecasting, where each prediction is an input to the next."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    inline,
    lit,
    sequence,
    struct,
    transform,
)

FORECAST_WEEKS = 12


def recursive_forecast(
    history: Column,
    predict_next: Callable[[Column], Column],
    steps: int = FORECAST_WEEKS,
) -> Column:
    """Forecast the next ``steps`` values of a series and return them as an array.

    ``history`` holds the latest observations, oldest first. ``predict_next`` receives the history plus all
    earlier predictions. The recursion is a single row-level expression, so it needs no shuffle and the query
    plan does not grow with the horizon.
    """
    series = aggregate(
        sequence(lit(1), lit(steps)),
        history.cast("array<double>"),
        lambda acc, _: array_append(acc, predict_next(acc)),
    )
    return F.slice(series, -steps, steps)


def explode_forecast(forecast: Column, value_name: str) -> Column:
    """Explode a forecast array into rows of ``forecast_week`` (one-based) and ``value_name``."""

    def to_week_struct(value: Column, index: Column) -> Column:
        return struct((index + 1).alias("forecast_week"), value.alias(value_name))

    return inline(transform(forecast, to_week_struct))
