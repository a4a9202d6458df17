"""Deterministic sampling, train/test splits and class weights.

Randomness comes from hashing the row id, never from ``rand``, so results are stable across partitioning,
input order and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from headworks.operators.joins import broadcast_if_small, join_dimension
from headworks.operators.windows import OrderedGroups
from headworks.session import materialize

SEED = 42


def uniform(namespace: str, *ids: Column | str, seed: int = SEED) -> Column:
    """Hash the ids to a uniform value in [0, 1). Values from different namespaces are independent."""
    return shiftrightunsigned(xxhash64(lit(f"{namespace}:{seed}"), *ids), 11) / float(
        1 << 53
    )


def in_sample(fraction: float, *ids: Column | str, seed: int = SEED) -> Column:
    """Return whether a row belongs to a uniform sample."""
    return uniform("sample", *ids, seed=seed) < fraction


def in_test_set(fraction: float, *ids: Column | str, seed: int = SEED) -> Column:
    """Return whether a row is in the test set. Holds out roughly ``fraction`` of each class without a shuffle."""
    return uniform("test", *ids, seed=seed) < fraction


def assign_stratified_folds(
    materialized_df: DataFrame,
    stratum: str,
    row_id: str,
    folds: int,
    test_share: float = 0.0,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test`` and, for training rows, a zero-based ``fold``, with exact proportions per stratum.

    Each stratum is ordered pseudo-randomly and assigned round-robin, so its test set is within one row of the
    target size and its folds differ by at most one row.
    """
    randomized = materialized_df.withColumn(
        "_draw", uniform("folds", row_id, seed=seed)
    )
    numbered = OrderedGroups.measure(randomized, stratum, ["_draw", row_id]).position(
        randomized, "_card"
    )
    row_number = col("_card")
    test_count, prev_test_count = (
        floor(n * test_share + 0.5) for n in (row_number, row_number - 1)
    )
    is_test = test_count > prev_test_count
    fold = when(~is_test, (row_number - test_count - 1) % folds).cast("int")
    return numbered.withColumns({"is_test": is_test, "fold": fold}).drop(
        "_draw", "_card"
    )


def compute_class_balance(
    df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``class_share`` and a balanced ``class_weight`` for each observed class."""
    counts = (
        df.where(col(label).isNotNull())
        .groupBy(*by, label)
        .agg(count("*").alias("row_count"))
    )
    window = Window.partitionBy(*by)
    class_count = col("row_count")
    total_count = F.sum("row_count").over(window)
    weight = total_count / (count("*").over(window) * class_count)
    return counts.withColumns(
        {"class_share": class_count / total_count, "class_weight": weight}
    )


def with_class_weights(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Add a ``class_weight`` column that gives every class the same total weight."""
    return join_dimension(
        df,
        broadcast_if_small(materialize(compute_class_balance(df, label, by))),
        [*by, label],
        "class_weight",
    )
