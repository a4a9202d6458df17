"""Shared streaming logic: reading file sources, deduplicating records and processing all available input."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, timestamp_millis
from pyspark.sql.streaming import DataStreamWriter

from headworks.operators.joins import broadcast_if_small
from headworks.operators.skew import HotKeys, find_hot_keys
from headworks.session import materialize
from headworks.sources.raw import RawTables
from headworks.sources.schemas import SCHEMAS
from headworks.sources.store import Store

BATCH_BYTES_SETTING = "spark.headworks.stream.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = str(2**40)

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# State holds every ID ever seen, so keep it on disk and upload only the changelog after each batch.
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default, Spark ignores files modified more than a week before the newest file it has seen.
_MAX_FILE_AGE = "36500d"

# Session settings are shared between threads, so queries must start one at a time.
_QUERY_START_LOCK = threading.Lock()


class Feed:
    """A named streaming job. Its checkpoint and state are stored in ``streams/<name>`` under the output directory."""

    def __init__(
        self, spark: SparkSession, name: str, input_dir: str, output_dir: str | None
    ):
        self.spark = spark
        self.name = name
        self.raw = RawTables(spark, input_dir)
        self.store = Store(spark, output_dir)
        self.folder = self.store.root / "streams" / name

    def arrivals(self, table: str) -> DataFrame:
        """Read a raw table's files as a stream, using its declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[table].ddl).options(
            maxFileAge=_MAX_FILE_AGE,
            maxBytesPerTrigger=self.spark.conf.get(
                BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES
            ),
        )
        return reader.parquet(self.raw.arrivals_path(table))

    def hot_keys(self, table: str, key: str) -> HotKeys:
        """Find hot keys in the files added since the last batch, or in the whole table if there are no new rows.

        Streaming state is never salted, so the hot keys can safely differ between runs.
        """
        df = self.raw[table]
        if commits := (self.folder / "checkpoint" / "commits").children():
            last_commit_time = timestamp_millis(
                lit(max(commit.modified_at() for commit in commits))
            )
            new_df = df.where(
                col("_metadata.file_modification_time") > last_commit_time
            )
            df = df if new_df.isEmpty() else new_df
        return find_hot_keys(df, key)

    def thin_copies(self, df: DataFrame, table: str) -> DataFrame:
        """Reduce shuffle skew by keeping only the first row per file for each hot primary key.

        Streaming deduplication has no map-side combine, so a batch aggregation, which does, finds those rows.
        ``df`` must derive from :meth:`arrivals`. Files that arrive after the aggregation pass through unfiltered.
        """
        (row_id,) = SCHEMAS[table].primary_key
        if not (hot_keys := self.hot_keys(table, row_id)):
            return df
        file_path = col("_metadata.file_path")
        row_index = col("_metadata.row_index")
        hot_df = (
            self.spark.read.schema(SCHEMAS[table].ddl)
            .parquet(self.raw.arrivals_path(table))
            .where(hot_keys.is_hot())
        )
        first_rows = hot_df.groupBy(
            col(row_id).alias("_id"), file_path.alias("_file")
        ).agg(F.min(row_index).alias("_first"))
        indexed_df = df.select(
            "*", file_path.alias("_in_file"), row_index.alias("_position")
        )
        is_duplicate = expr(
            f"{row_id} = _id AND _in_file = _file AND _position > _first"
        )
        return indexed_df.join(
            broadcast_if_small(materialize(first_rows)), is_duplicate, "left_anti"
        ).select(*df.columns)

    def first_deliveries(self, df: DataFrame, table: str) -> DataFrame:
        """Deduplicate the stream on the primary key of ``table``, no matter how late duplicates arrive."""
        return self.thin_copies(df, table).dropDuplicates(
            list(SCHEMAS[table].primary_key)
        )

    def append(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Append all available rows to the job's table exactly once, and return the full table."""
        table_path = (self.folder / "table").path
        self._run(
            df.writeStream.format("parquet")
            .partitionBy(*partition_by)
            .option("path", table_path)
        )
        return self.spark.read.schema(df.schema).parquet(table_path).select(*df.columns)

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each batch's new or updated rows and its ID. A restart may replay a batch."""
        self._run(df.writeStream.outputMode("update").foreachBatch(process_batch))

    def own_store(self, batch_id: int | None = None) -> Store:
        """Return a store rooted at the job's directory. Writes are idempotent for a given ``batch_id``."""
        return Store(
            self.spark,
            self.folder.path,
            None if batch_id is None else f"batch-{batch_id}",
        )

    def _run(self, writer: DataStreamWriter) -> None:
        writer = writer.option("checkpointLocation", (self.folder / "checkpoint").path)
        with _QUERY_START_LOCK, _default_state_store_settings(self.spark):
            query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _default_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings while a query starts and copies the session config."""
    defaults = dict(_ROCKSDB_STATE_SETTINGS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # State partitions are never coalesced, and in local mode the overhead of the default 200 outweighs the work.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in missing_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)
