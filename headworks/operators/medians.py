"""Exact medians that scale to any number of rows.

Spark's built-in ``median`` holds every distinct value of a group in one task's memory. These functions avoid that.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from headworks.operators.joins import broadcast_if_small, join_dimension
from headworks.operators.windows import OrderedGroups
from headworks.session import materialize

_HISTOGRAM_BUCKETS = 8192

# Intervals with at most this many values use one bucket per distinct value, which ends the search.
_SMALL_INTERVAL_SIZE = 32_768


@dataclass(frozen=True)
class ColumnRange:
    """A numeric column's non-null count, null count, min and max (both None if it has no non-null values)."""

    values: int
    nulls: int
    low: float | None
    high: float | None


@dataclass(frozen=True)
class _MedianSearchState:
    """The interval containing a column's middle values, and their ranks among its ``size`` values."""

    low: float
    high: float
    size: int
    first_rank: int
    second_rank: int


def compute_column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnRange]:
    """Compute the non-null count, null count, min and max of numeric columns in a single pass."""
    stats_template = (
        "struct(count({0}), count(*) - count({0}), double(min({0})), double(max({0})))"
    )
    row = df.selectExpr(
        *(stats_template.format(f"`{name}`") for name in columns)
    ).first()
    return {name: ColumnRange(*stats) for name, stats in zip(columns, row)}


def compute_exact_medians(
    materialized_df: DataFrame, ranges: Mapping[str, ColumnRange]
) -> dict[str, float]:
    """Compute each column's exact median, averaging the two middle values for even counts.

    Values must be finite. Columns with no non-null values are omitted.

    Each pass builds a histogram over every unresolved column's interval and narrows the interval to the bucket
    containing the median. Most data converges in one to three scans, and only bucket counts are shuffled.
    """
    states = {
        name: _MedianSearchState(
            stats.low,
            stats.high,
            stats.values,
            (stats.values + 1) // 2,
            stats.values // 2 + 1,
        )
        for name, stats in ranges.items()
        if stats.values
    }
    medians = {}
    while states:
        next_states = {}
        for name, (first, second) in _find_median_buckets(
            materialized_df, states
        ).items():
            first_rank = states[name].first_rank - first.before
            second_rank = states[name].second_rank - second.before
            middle_values = _value_at_rank(first, first_rank), _value_at_rank(
                second, second_rank
            )
            if None in middle_values:
                next_states[name] = _MedianSearchState(
                    first.low, first.high, first.size, first_rank, second_rank
                )
            else:
                medians[name] = middle_values[0] / 2 + middle_values[1] / 2
        states = next_states
    return medians


def _value_at_rank(bucket: Row, rank: int) -> float | None:
    """Return the value at ``rank`` in a bucket, or None if the bucket's min and max do not determine it."""
    if rank == 1 or bucket.low == bucket.high:
        return bucket.low
    return bucket.high if rank == bucket.size else None


def _find_median_buckets(
    df: DataFrame, states: Mapping[str, _MedianSearchState]
) -> dict[str, tuple[Row, Row]]:
    """Return the histogram buckets containing each column's lower and upper middle values."""
    names = list(states)
    stack_args = ", ".join(
        f"{slot}, double(`{name}`), {state.low!r}D, {state.high!r}D, {state.size <= _SMALL_INTERVAL_SIZE}"
        for slot, (name, state) in enumerate(states.items())
    )
    bucket = expr(
        f"if(is_final, x, floor(try_divide(x - low, high - low) * {_HISTOGRAM_BUCKETS}))"
    )
    histogram = (
        df.selectExpr(
            f"stack({len(names)}, {stack_args}) AS (slot, x, low, high, is_final)"
        )
        .where("x BETWEEN low AND high")
        .groupBy("slot", bucket.alias("bucket"))
        .agg(
            count("*").alias("size"), F.min("x").alias("low"), F.max("x").alias("high")
        )
    )
    running_count = F.sum("size").over(Window.partitionBy("slot").orderBy("bucket"))
    ranks = ", ".join(
        f"array({state.first_rank}L, {state.second_rank}L)" for state in states.values()
    )
    ranked = histogram.withColumns(
        {"before": running_count - col("size"), "ranks": expr(f"array({ranks})[slot]")}
    )
    median_buckets = ranked.where("before + size >= ranks[0] AND before < ranks[1]")
    bucket_rows = sorted(median_buckets.collect(), key=lambda row: row.before)
    buckets_by_column = {
        name: [row for row in bucket_rows if row.slot == slot]
        for slot, name in enumerate(names)
    }
    return {name: (rows[0], rows[-1]) for name, rows in buckets_by_column.items()}


def median_per_key(df: DataFrame, key: str, column: str) -> DataFrame:
    """Compute the exact ``median`` of a column per key, ignoring null keys and null values."""
    counts = materialize(df.dropna(subset=[key, column]).groupBy(key, column).count())
    ranked = OrderedGroups.measure(counts, key, [column]).running_sum(
        counts, "reached", col("count")
    )
    sizes = broadcast_if_small(counts.groupBy(key).agg(F.sum("count").alias("size")))
    middle_df = join_dimension(ranked, sizes, key, "size").where(
        "2 * reached >= size AND 2 * (reached - count) <= size"
    )
    return middle_df.groupBy(key).agg(avg(column).alias("median"))
