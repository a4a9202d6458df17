"""A merge-on-read table that supports upserts without a full rewrite."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from headworks.operators.aggregates import latest_per_key
from headworks.sources.files import Location
from headworks.sources.store import SNAPSHOTS, Store


class KeyedTable:
    """A base snapshot with one row per key, plus the upsert batches written since.

    An upsert writes only its own rows and commits atomically, so an interrupted write leaves the table unchanged.
    Batches are merged with the snapshot on read, and compacted into a new snapshot once there are ``compact_after``
    of them. Concurrent writers are not supported. ``schema`` is optional when reading an existing table.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        compact_after: int = 32,
    ):
        self.store = store
        self.name = name
        self.keys = list(keys)
        self.compact_after = compact_after
        self._snapshots = store.revisions(SNAPSHOTS, name)
        self.schema = schema or self._stored_schema()

    def _stored_schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(
                f"No keyed table named {self.name} in {self.store.root.path}"
            )
        return self.store.spark.read.parquet(self._snapshots.current().path).schema

    def _scan(self, *locations: Location) -> DataFrame:
        return self.store.spark.read.schema(self.schema).parquet(
            *(location.path for location in locations)
        )

    def exists(self) -> bool:
        return self._snapshots.current() is not None

    def read(self) -> DataFrame:
        """Return the current state of the table. Later upserts do not affect the returned DataFrame."""
        snapshot = self._snapshots.current()
        if snapshot is None:
            return self.store.spark.createDataFrame([], self.schema).limit(0)
        batches = self.store.upserts(self.name, snapshot).complete()
        if not batches:
            return self._scan(snapshot)
        upserts_df = self._scan(*batches)
        unchanged_df = self._scan(snapshot).join(
            upserts_df.select(*self.keys), self.keys, "left_anti"
        )
        if len(batches) > 1:
            upserts_df = latest_per_key(
                upserts_df.select("*", "_metadata.file_path"), self.keys, ["file_path"]
            )
        columns = self.schema.fieldNames()
        return unchanged_df.select(*columns).union(upserts_df.select(*columns))

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must contain at most one row per key."""
        writer = df.select(*self.schema.fieldNames()).write.format("parquet")
        snapshot = self._snapshots.current()
        if snapshot is None:
            self._snapshots.save(writer)
            return
        batches = self.store.upserts(self.name, snapshot)
        batches.save(writer)
        if len(batches.started()) >= self.compact_after:
            self._snapshots.save(self.read().write.format("parquet"))
