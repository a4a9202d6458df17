"""Null imputation and feature scaling. Statistics are collected to the driver and inlined as literals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, lit, stddev_pop, struct

from headworks.operators.medians import ColumnRange, compute_exact_medians
from headworks.operators.statistics import has_multiple_values


def fill_with_medians(
    materialized_df: DataFrame, ranges: Mapping[str, ColumnRange]
) -> DataFrame:
    """Impute nulls in each column of ``ranges`` with that column's exact median.

    All of these columns are cast to double, since the median of integers can be fractional.
    """
    medians = compute_exact_medians(
        materialized_df, {name: stats for name, stats in ranges.items() if stats.nulls}
    )
    cast_df = materialized_df.withColumns(
        {name: expr(f"double(`{name}`)") for name in ranges}
    )
    return cast_df.fillna(medians) if medians else cast_df


def min_max_scale(name: str, stats: ColumnRange) -> Column:
    """Scale a column to [0, 1]. Returns 0 for a constant column and null for an all-null one."""
    if not stats.values:
        return lit(None).cast("double")
    return (col(name) - stats.low) / ((stats.high - stats.low) or 1.0)


def standardize_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return each column's z-score using the population standard deviation, or 0 for a constant column."""
    moments = df.agg(
        *(
            struct(has_multiple_values(name), avg(name), stddev_pop(name))
            for name in columns
        )
    ).first()
    return [
        (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (has_variance, mean, stddev) in zip(columns, moments)
    ]
