"""Null-aware arithmetic that never raises on division by zero."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    greatest,
    least,
    lit,
    rint,
    size,
    try_divide,
    when,
)

SUMMATION_TOLERANCE = 1e-9


def as_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def exceeds(column: Column | str, threshold: float) -> Column:
    """Check whether a value exceeds a threshold by more than the floating-point tolerance for summation order.

    Returns false for null.
    """
    return coalesce(as_column(column) - threshold > SUMMATION_TOLERANCE, lit(False))


def clip(
    column: Column | str,
    lower: Column | float | None = None,
    upper: Column | float | None = None,
) -> Column:
    """Clip a value to the bounds, preserving nulls (``least`` and ``greatest`` alone would return the bound)."""
    value = clipped = as_column(column)
    if lower is not None:
        clipped = greatest(clipped, lit(lower))
    if upper is not None:
        clipped = least(clipped, lit(upper))
    return when(value.isNotNull(), clipped)


def round_half_even(column: Column | str, decimals: int = 0) -> Column:
    """Round like NumPy and pandas: scale, round to the nearest integer (ties to even), then scale back.

    ``bround`` uses the decimal string representation instead, so it differs on values such as 2.675.
    """
    scale = 10.0**decimals
    return rint(as_column(column) * scale) / scale


def round_to_bigint(column: Column | str) -> Column:
    """Round to the nearest bigint, with ties to even."""
    return rint(column).cast("bigint")


def round_columns(df: DataFrame, decimals: int | Mapping[str, int]) -> DataFrame:
    """Round all double columns to the same precision or, given a mapping, each named column to its own."""
    if isinstance(decimals, int):
        decimals = {name: decimals for name, dtype in df.dtypes if dtype == "double"}
    return df.withColumns(
        {name: round_half_even(name, places) for name, places in decimals.items()}
    )


def zero_if_null(column: Column | str) -> Column:
    return coalesce(column, lit(0))


def safe_ratio(
    numerator: Column | str, denominator: Column | str, epsilon: float = 0.0
) -> Column:
    """Return ``numerator / (denominator + epsilon)``, or null if that divisor is zero."""
    return try_divide(numerator, as_column(denominator) + epsilon)


def share(part: Column | str, total: Column | str) -> Column:
    """Return ``part / total``, or 0 if the total is zero or either input is null."""
    return zero_if_null(try_divide(part, total))


def pct_change(new: Column | str, old: Column | str) -> Column:
    return try_divide(100 * (as_column(new) - as_column(old)), old)


def weighted_sum(terms: Iterable[tuple[Column | str, Column | float]]) -> Column:
    """Sum the products of (value, weight) pairs from left to right; null if any input is null."""
    return reduce(operator.add, (as_column(value) * weight for value, weight in terms))


def array_mean(values: Column) -> Column:
    """Return the mean of an array's non-null elements, or null if there are none."""
    non_null = array_compact(values)
    return try_divide(
        aggregate(non_null, lit(0.0), lambda acc, value: acc + value), size(non_null)
    )
