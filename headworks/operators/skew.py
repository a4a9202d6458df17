"""Data skew handling: detect hot keys and distribute their rows across tasks.

Adaptive query execution (AQE) splits a hot key in a plain join, but not in a window, on the nullable side of an
outer join, or in a stateful stream. Those operators call :func:`find_hot_keys` first. Detection is sample-based
and only affects the query plan: results are the same whichever keys are classified as hot.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

MIN_HOT_ROWS_SETTING = "spark.headworks.skew.minHotRows"
DEFAULT_MIN_HOT_ROWS = 5_000

# These bound the sample size and the number of hot keys and slices, regardless of table size.
_MIN_TASKS = 8
_MAX_TASKS = 10_000
_SAMPLED_ROWS_PER_TASK = 64
_SAMPLED_ROWS_PER_SLICE = 16

# A task holds all its distinct rows in memory, so larger tables get more tasks rather than larger ones.
MAX_DISTINCT_ROWS_PER_TASK = 500_000
# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
_SPLITS_PER_TASK = 16

SALT_COLUMN = "_salt"
_ROW_HASH_COLUMN = "_row_hash"


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a key column. Falsy if there are none.

    ``spread`` is the number of salt buckets the hottest key needs. ``cuts`` are sampled boundary rows, as dicts,
    that split each hot key's rows into slices of similar size. ``table_rows`` is the table's total row count.
    """

    key: str
    values: Sequence = ()
    spread: int = 1
    cuts: Sequence[dict] = ()
    table_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.values)

    def is_hot(self) -> Column:
        key = col(self.key)
        is_match = key.isNotNull() & key.isin(
            [value for value in self.values if value is not None]
        )
        return is_match | key.isNull() if None in self.values else is_match

    def scatter(self, df: DataFrame, row_id: str) -> DataFrame:
        """Add ``SALT_COLUMN``: a hash bucket of ``row_id`` for hot keys, and 0 for all other keys."""
        salt = pmod(xxhash64(row_id), lit(self.spread)).cast("int")
        return df.withColumn(SALT_COLUMN, when(self.is_hot(), salt).otherwise(0))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate hot-key rows once per salt value, for joining to rows salted by :meth:`scatter`."""
        max_salt = when(self.is_hot(), self.spread - 1).otherwise(0)
        return df.withColumn(SALT_COLUMN, explode(sequence(lit(0), max_salt)))


def get_task_count(spark: SparkSession) -> int:
    """Return the target number of tasks for this cluster, clamped to fixed bounds."""
    parallelism = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(max(parallelism, _MIN_TASKS), _MAX_TASKS)


def _min_coalesced_partitions(spark: SparkSession) -> int:
    """Return the minimum number of partitions that AQE may coalesce a large shuffle into."""
    return min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def find_hot_keys(
    df: DataFrame, key: str, order_by: Sequence[str] = (), min_rows: int | None = None
) -> HotKeys:
    """Find the values of ``key`` whose row count exceeds both the average rows per task and ``min_rows``.

    Large tables use more tasks, so a key with a few percent of the rows is hot even on a small cluster.
    With ``order_by``, hot keys are also split into slices that are contiguous in that order. ``df`` is counted
    and sampled, so it should be a scan of stored data; only the named columns are read.
    """
    spark = df.sparkSession
    if min_rows is None:
        min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    row_count = df.count()
    num_tasks = min(
        max(get_task_count(spark), row_count // MAX_DISTINCT_ROWS_PER_TASK), _MAX_TASKS
    )
    rows_per_task = max(row_count // num_tasks, min_rows, _SAMPLED_ROWS_PER_TASK)
    if row_count <= rows_per_task:
        return HotKeys(key, table_rows=row_count)

    sample = df.select(key, *order_by).sample(
        _SAMPLED_ROWS_PER_TASK / rows_per_task, seed=0
    )
    groups = sample.groupBy(key).agg(
        sort_array(collect_list(struct(key, *order_by))).alias("sampled")
    )
    slice_bounds = F.filter(
        "sampled", lambda _, index: (index + 1) % _SAMPLED_ROWS_PER_SLICE == 0
    )
    hot = groups.where(size("sampled") > _SAMPLED_ROWS_PER_TASK).select(
        key, to_json(slice_bounds)
    )
    bounds_by_key = {
        value: json.loads(bounds_json) for value, bounds_json in hot.collect()
    }
    # A boundary with null sort columns sorts before all rows of its key, so no slice spans two keys.
    start_bounds = [{key: bounds[0].get(key)} for bounds in bounds_by_key.values()]
    return HotKeys(
        key,
        values=list(bounds_by_key),
        spread=max(map(len, bounds_by_key.values()), default=1),
        cuts=(
            start_bounds
            + [bound for bounds in bounds_by_key.values() for bound in bounds]
            if order_by
            else ()
        ),
        table_rows=row_count,
    )


def _deduplicate_salted(df: DataFrame, hot: HotKeys, num_partitions: int) -> DataFrame:
    """Deduplicate rows across balanced partitions. Hot keys are salted; every other key stays in one partition."""
    hashed = df.withColumn(_ROW_HASH_COLUMN, xxhash64(*df.columns))
    # Pre-aggregate only heavily duplicated rows; doing so for all rows would hold a whole input split in memory.
    if hot_hashes := find_hot_keys(hashed, _ROW_HASH_COLUMN):
        hashed = hashed.where(~hot_hashes.is_hot()).union(
            hashed.where(hot_hashes.is_hot()).distinct()
        )
    salted = replace(hot, spread=_SPLITS_PER_TASK * num_partitions).scatter(
        hashed, _ROW_HASH_COLUMN
    )
    return (
        salted.drop(_ROW_HASH_COLUMN)
        .repartition(num_partitions, hot.key, SALT_COLUMN)
        .distinct()
        .drop(SALT_COLUMN)
    )


def deduplicate_colocated(df: DataFrame, hot: HotKeys) -> DataFrame:
    """Deduplicate rows using a shuffle that a downstream join or aggregation on ``hot.key`` can reuse.

    If any key is hot, rows are partitioned by their content instead, and heavily duplicated rows are
    deduplicated before the shuffle.
    """
    if hot.table_rows <= MAX_DISTINCT_ROWS_PER_TASK * _min_coalesced_partitions(
        df.sparkSession
    ):
        return df.distinct() if hot else df.repartition(hot.key).distinct()
    # Use a power of two so that tables of similar size can still be joined without another shuffle.
    num_partitions = 1 << (hot.table_rows // MAX_DISTINCT_ROWS_PER_TASK).bit_length()
    return (
        _deduplicate_salted(df, hot, num_partitions)
        if hot
        else df.repartition(num_partitions, hot.key).distinct()
    )
