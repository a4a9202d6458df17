"""Aggregations that reduce on the map side, so that a hot key's rows are never all shuffled to one task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from headworks.functions.numeric import as_column, zero_if_null


def mean_columns(*names: str) -> list[Column]:
    """Return the mean of each column, ignoring nulls and keeping the original column name."""
    return [avg(name).alias(name) for name in names]


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(value))


def weighted_total(value: Column | str, weight_col: str) -> Column:
    return sum_or_zero(as_column(value) * col(weight_col))


def weighted_count(condition: Column, weight_col: str) -> Column:
    return sum_or_zero(when(condition, col(weight_col)))


def weighted_mean(value: Column | str, weight_col: str) -> Column:
    """Return the mean of the non-null values weighted by ``weight_col``, or null if there are none."""
    return try_divide(
        weighted_total(value, weight_col),
        weighted_count(as_column(value).isNotNull(), weight_col),
    )


def last_non_null(value_col: str, order_by: str) -> Column:
    """Return the last non-null value when ordered by ``order_by``."""
    return max_by(value_col, when(col(value_col).isNotNull(), col(order_by)))


def mode_from_counts(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest count, breaking ties by the smallest value."""
    return F.min(when(col(value_col).isNotNull(), struct(-col(count_col), value_col)))[
        value_col
    ]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rows: int = 1
) -> DataFrame:
    """Keep the latest ``rows`` rows per key. Spark applies the per-key limit before the shuffle."""
    newest_first = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return (
        df.withColumn("_age", row_number().over(newest_first))
        .where(col("_age") <= rows)
        .drop("_age")
    )


def collect_recent_rows(
    df: DataFrame, key: str, order_by: Sequence[str], rows: int
) -> DataFrame:
    """Return one row per key, with its latest ``rows`` rows in a ``recent`` array, oldest first."""
    value_cols = [name for name in df.columns if name != key and name not in order_by]
    recent = sort_array(collect_list(struct(*order_by, *value_cols)))
    return (
        latest_per_key(df, [key], order_by, rows)
        .groupBy(key)
        .agg(recent.alias("recent"))
    )


def with_scopes(
    df: DataFrame, label: str, column: str, even_if_empty: bool = False
) -> DataFrame:
    """Emit each row with ``scope`` "all" and, if ``column`` is not null, again with "<label>:<value>".

    Grouping by scope then gives the grand total and subtotals in one pass. ``even_if_empty`` adds a row of nulls to
    "all", so that the grand total appears even for empty input.
    """
    scopes = array(lit("all"), concat(lit(f"{label}:"), column))
    scoped = df.withColumn("scope", explode(scopes)).where("scope IS NOT NULL")
    if not even_if_empty:
        return scoped
    return union_all([scoped, df.sparkSession.sql("SELECT 'all' AS scope")])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
