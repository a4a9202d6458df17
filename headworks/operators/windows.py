"""Skew-tolerant window functions: lags, rolling frames, running sums, row numbers and run lengths.

A Spark window processes each group in a single task. Here, hot groups are split into contiguous slices that run
in parallel, and each slice receives only what it needs from the preceding slices: their last few rows or their
aggregate. Other groups use a regular window.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    from_json,
    greatest,
    lag,
    lit,
    rank,
    sort_array,
    struct,
    try_element_at,
    when,
)

from headworks.functions.numeric import as_column, zero_if_null
from headworks.operators.aggregates import latest_per_key, union_all
from headworks.operators.skew import HotKeys, find_hot_keys

_SLICE_COLUMN = "_slice"
_OVERLAP_COLUMN = "_borrowed"
_GLOBAL_KEY_COLUMN = "_everything"


def trailing_window(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return a frame of the last ``num_rows`` rows, including the current row. It is row-based, not date-based."""
    return window.rowsBetween(1 - num_rows, Window.currentRow)


def lag_or_current(column: str, window: WindowSpec) -> Column:
    """Return the previous row's value, falling back to the current value if it is null or missing."""
    return coalesce(lag(column).over(window), col(column))


def change_from_previous(column: str, window: WindowSpec) -> Column:
    """Return the current value minus the previous row's, or 0 if either is null or missing."""
    return zero_if_null(col(column) - lag(column).over(window))


def average_rank(column: str, window: WindowSpec) -> Column:
    """Return the one-based ascending rank within an unordered window, assigning ties their average rank."""
    ordered = window.orderBy(column)
    return (rank().over(ordered) + count("*").over(ordered)) / 2


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations partitioned by ``key`` and sorted by ``order`` (ascending, nulls first).

    ``order`` must be unique within a group. Construct directly if groups are known to be small; otherwise use
    :meth:`measure`.
    """

    key: str
    order: Sequence[str]
    hot: HotKeys | None = None

    @classmethod
    def measure(
        cls, materialized_df: DataFrame, key: str, order_by: Sequence[str]
    ) -> OrderedGroups:
        """Sample a materialized table to find its hot keys and their slice boundaries."""
        return cls(key, order_by, find_hot_keys(materialized_df, key, order_by))

    def look_back(
        self,
        df: DataFrame,
        lookback: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add the window columns from ``build_columns``, which may read at most ``lookback`` preceding rows.

        Rows are deduplicated on the key and sort columns. Duplicates are adjacent after the window's sort, so
        dropping them needs no extra shuffle.
        """
        window = self._window()
        is_duplicate = lag(lit(True), 1, False).over(window)
        for name in self.order:
            is_duplicate &= lag(name).over(window).eqNullSafe(col(name))
        input_df = self._sliced_with_lead_in(df, lookback) if self.hot else df
        deduplicated = input_df.withColumn("_is_copy", is_duplicate).where(
            "NOT _is_copy"
        )
        result = deduplicated.withColumns(dict(build_columns(window))).drop("_is_copy")
        return (
            result.where(col(_OVERLAP_COLUMN).isNull()).drop(
                _OVERLAP_COLUMN, _SLICE_COLUMN
            )
            if self.hot
            else result
        )

    def running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the cumulative sum of ``value`` within each group, including the current row. Nulls count as 0."""
        return self._running(
            df, name, F.sum, zero_if_null(value), lambda a, b: zero_if_null(a) + b
        )

    def position(self, df: DataFrame, name: str) -> DataFrame:
        """Add a one-based bigint row number within each group."""
        return self.running_sum(df, name, lit(1))

    def run_length(
        self,
        df: DataFrame,
        name: str,
        condition: Column,
        restarts: Column | None = None,
    ) -> DataFrame:
        """Count consecutive rows matching ``condition``: true, true, false, true gives 1, 2, 0, 1.

        A row where ``restarts`` is true starts a new run, regardless of the preceding rows.
        """
        row_number = col("_position")
        run_start = when(~condition | condition.isNull(), row_number)
        if restarts is not None:
            run_start = run_start.when(restarts, row_number - 1)
        runs = self._running(
            self.position(df, "_position"), "_run_start", F.max, run_start, greatest
        )
        return runs.withColumn(name, row_number - zero_if_null("_run_start")).drop(
            "_position", "_run_start"
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(
            self.key, *([_SLICE_COLUMN] if self.hot else [])
        ).orderBy(*self.order)

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Assign hot-key rows a global one-based slice id by binary search over the boundaries. Other rows get 0."""
        dtypes = dict(df.dtypes)
        fields = ", ".join(
            f"`{name}` {dtypes[name]}" for name in (self.key, *self.order)
        )
        bounds = sort_array(
            from_json(lit(json.dumps(self.hot.cuts)), f"array<struct<{fields}>>")
        )
        sort_key = struct(self.key, *self.order)

        def advance_index(index: Column, step: Column) -> Column:
            return when(
                try_element_at(bounds, index + step) <= sort_key, index + step
            ).otherwise(index)

        # Use a single aggregate expression: if the loop were unrolled, optimizer inlining would grow it exponentially.
        steps = [1 << bit for bit in reversed(range(len(self.hot.cuts).bit_length()))]
        slice_id = F.aggregate(lit(steps), lit(0), advance_index)
        return df.withColumn(
            _SLICE_COLUMN, when(self.hot.is_hot(), slice_id).otherwise(0)
        )

    def _sliced_with_lead_in(self, df: DataFrame, lookback: int) -> DataFrame:
        """Split hot groups into slices, and copy the preceding ``lookback`` rows into each slice as overlap.

        Overlap rows are always among the last ``lookback`` rows of their own slice, so only those tails are sorted
        together. Hot groups are deduplicated first, because a slice boundary cannot separate duplicates.
        """
        is_hot = self.hot.is_hot()
        hot_rows = self._with_slice(
            df.where(is_hot).dropDuplicates([self.key, *self.order])
        )
        tails = latest_per_key(hot_rows, [_SLICE_COLUMN], self.order, lookback)
        following = (
            Window.partitionBy(self.key).orderBy(*self.order).rowsBetween(1, lookback)
        )
        target_slices = array_remove(
            collect_set(_SLICE_COLUMN).over(following), col(_SLICE_COLUMN)
        )
        overlap = (
            tails.withColumn("_borrowers", target_slices)
            .withColumn(_SLICE_COLUMN, explode("_borrowers"))
            .drop("_borrowers")
        )
        return union_all(
            [
                df.where(~is_hot),
                hot_rows,
                overlap.withColumn(_OVERLAP_COLUMN, lit(True)),
            ]
        )

    def _running(
        self,
        df: DataFrame,
        name: str,
        aggregate: Callable[[Column], Column],
        value: Column,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        running_agg = aggregate(value).over(
            self._window().rowsBetween(Window.unboundedPreceding, 0)
        )
        if not self.hot:
            return df.withColumn(name, running_agg)
        sliced = self._with_slice(df)
        totals = (
            sliced.where(self.hot.is_hot())
            .groupBy(self.key, _SLICE_COLUMN)
            .agg(aggregate(value).alias("_total"))
        )
        preceding = (
            Window.partitionBy(self.key)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_totals = totals.select(
            _SLICE_COLUMN, aggregate(col("_total")).over(preceding).alias("_carried")
        )
        # Safe to broadcast: there is one row per slice, and find_hot_keys bounds the number of slices.
        joined = sliced.withColumn(name, running_agg).join(
            broadcast(prefix_totals), _SLICE_COLUMN, "left"
        )
        return joined.withColumn(name, combine(col("_carried"), col(name))).drop(
            _SLICE_COLUMN, "_carried"
        )


def with_global_row_number(
    materialized_df: DataFrame, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a one-based global row number to a materialized table without a single-partition sort.

    ``order_by`` sorts ascending with nulls first and must have no ties; negate a numeric column to sort descending.
    """
    sort_columns = {
        f"_order_{i}": as_column(column) for i, column in enumerate(order_by)
    }
    keyed = materialized_df.withColumns({_GLOBAL_KEY_COLUMN: lit(0), **sort_columns})
    hot = find_hot_keys(keyed, _GLOBAL_KEY_COLUMN, list(sort_columns), min_rows=0)
    return (
        OrderedGroups(_GLOBAL_KEY_COLUMN, list(sort_columns), hot)
        .position(keyed, name)
        .drop(_GLOBAL_KEY_COLUMN, *sort_columns)
    )
