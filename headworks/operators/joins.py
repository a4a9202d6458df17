"""Fact-to-dimension and fact-to-fact joins.

A table is broadcast only after a size check. Larger tables use a shuffle join, where known hot keys on the fact side
are salted and any other skew is handled by adaptive query execution.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, when

from headworks.operators.skew import (
    SALT_COLUMN,
    HotKeys,
    deduplicate_colocated,
    find_hot_keys,
)

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a stored table's file size is within the broadcast threshold."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's file size is within the broadcast threshold.

    Intended for low-cardinality join keys, such as cities. Shuffling on those would leave most tasks idle, so the
    threshold is higher than Spark's default.
    """
    return broadcast(dimension) if is_broadcastable(dimension) else dimension


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    *columns: Column | str,
    defaults: Mapping[str, object] | None = None,
    hot: HotKeys | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Left join ``columns`` from a dimension that has one row per key, preserving every row of ``df``.

    Unmatched rows get the column's value from ``defaults``, or null if it has none. Nulls in matched rows are
    preserved, so a missing dimension row stays distinct from a missing value. Keys in ``hot`` are salted by
    ``row_id``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    attributes = dimension.select(*keys, lit(True).alias("_matched"), *columns)
    joined = (
        salted_join(df, attributes, hot, row_id, "left")
        if hot
        else df.join(attributes, keys, "left")
    )

    def apply_default(name: str) -> Column | str:
        if name not in (defaults or {}):
            return name
        return when(col("_matched"), col(name)).otherwise(defaults[name]).alias(name)

    return joined.select(
        *df.columns, *map(apply_default, attributes.columns[len(keys) + 1 :])
    )


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], name: str
) -> DataFrame:
    """Add a 0/1 column indicating whether the row's join key appears at least once in ``lookup_df``."""
    keys = [on] if isinstance(on, str) else list(on)
    return join_dimension(
        df,
        lookup_df.select(*keys).distinct(),
        keys,
        lit(1).alias(name),
        defaults={name: 0},
    )


def salted_join(
    many: DataFrame, one: DataFrame, hot: HotKeys, row_id: str, how: str
) -> DataFrame:
    """Join on ``hot.key``, which is unique in ``one``, salting the hot keys of ``many`` to spread them across tasks."""
    if not hot:
        return many.join(one, hot.key, how)
    return (
        hot.scatter(many, row_id)
        .join(hot.replicate(one), [hot.key, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def skew_aware_join(
    many: DataFrame, one: DataFrame, on: str, row_id: str, how: str = "inner"
) -> DataFrame:
    """Join two stored tables on a key that is unique in ``one`` and may be skewed in ``many``.

    ``one`` is broadcast if its files are small enough. Otherwise, hot keys are detected and salted by ``row_id``.
    """
    if is_broadcastable(one):
        return many.join(broadcast(one), on, how)
    return salted_join(many, one, find_hot_keys(many, on), row_id, how)


def join_children(
    parents: DataFrame,
    children: DataFrame,
    on: str,
    child_id: str,
    keep_childless: bool = False,
) -> DataFrame:
    """Join each parent to the deduplicated rows that reference it in a stored child table.

    Normally a single shuffle of the children covers both deduplication and the join. Parent keys with very many
    children are salted.
    """
    children = children.where(col(on).isNotNull())
    hot = find_hot_keys(children, on)
    # Both sides are fact tables. Compressed files can look small enough to broadcast, so force a sort-merge join.
    children = deduplicate_colocated(children, hot).hint("merge")
    if not keep_childless:
        return salted_join(children, parents, hot, child_id, "inner")
    joined = salted_join(children, parents, hot, child_id, "right")
    # A hot parent always has children, so drop its unmatched salted replicas rather than report them as childless.
    return joined.where(col(child_id).isNotNull() | ~hot.is_hot()) if hot else joined
