"""Read raw tables from a job's input directory."""

from __future__ import annotations

import hashlib
from functools import cached_property, partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    first,
    lit,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from headworks import __version__
from headworks.session import run_concurrently
from headworks.sources.files import Location
from headworks.sources.schemas import PREPARED_TABLES, SCHEMAS, require_columns
from headworks.sources.store import Store

# ID column metadata that marks a table as free of duplicate rows, so jobs can skip the deduplication shuffle.
DEDUPLICATED_METADATA = {"headworks.withoutCopies": True}


def empty_table(spark: SparkSession, ddl: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(ddl)
    ]
    return spark.range(0).select(*null_cols).limit(0)


def _columns_in_every_file(df: DataFrame) -> set[str]:
    """Return the columns present in every file of a Parquet table. Spark infers the schema from only one footer."""
    files, spark = df.inputFiles(), df.sparkSession
    if len(files) < 2:
        return set(df.columns)

    def read_footers(batches):
        for batch in batches:
            for file_system, path in map(FileSystem.from_uri, batch["uri"].to_pylist()):
                partition_cols = [
                    segment.partition("=")[0]
                    for segment in path.split("/")
                    if "=" in segment
                ]
                yield pa.record_batch(
                    {
                        "columns": [
                            pq.read_schema(path, filesystem=file_system).names
                            + partition_cols
                        ]
                    }
                )

    files_df = spark.createDataFrame(pa.table({"uri": files})).repartition(
        len(files) // 100 + 1
    )
    file_schemas = (
        files_df.mapInArrow(read_footers, "columns array<string>").distinct().collect()
    )
    return set.intersection(*(set(file_schema.columns) for file_schema in file_schemas))


def _to_raw_schema(name: str, prepared_df: DataFrame) -> DataFrame:
    """Convert a prepared table back to the schema of its raw source table."""
    schema = SCHEMAS[name]
    if name == "supply_disruptions":
        affected_wards = array_join(
            sort_array(collect_list(coalesce("ward_id", lit("")))), "|"
        )
        event_cols = [column for column in schema.columns if column != "affected_wards"]
        prepared_df = prepared_df.groupBy("disruption_id").agg(
            affected_wards.alias("affected_wards"),
            *(first(column).alias(column) for column in event_cols[1:]),
        )
    typed_df = prepared_df.select(
        *(col(column).cast(dtype) for column, dtype in schema.types.items())
    )
    return typed_df.withMetadata(schema.columns[0], DEDUPLICATED_METADATA)


class RawTables:
    """Access raw tables by name with their declared schemas, e.g. ``raw["wards"]``.

    The input directory holds one ``<name>.parquet`` file or directory per table, or is the output directory of a CSV
    load or of ``preprocess_run``. In the last case, jobs reuse the stored fact tables instead of recomputing them.
    """

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.folder = Location(spark, str(input_dir))
        self._store = Store(spark, self.folder.path)
        self._listings: dict[str, tuple] = {}

    @cached_property
    def _delivery(self) -> Location:
        """The current delivery, cached so that a job never mixes tables from different deliveries."""
        return self._store.deliveries().current() or self.folder

    def _prepared_location(self, name: str) -> Location | None:
        if name not in PREPARED_TABLES or (self._delivery / f"{name}.parquet").exists():
            return None
        return self._store.revisions("tables", PREPARED_TABLES[name].name).current()

    def location(self, name: str) -> Location:
        return self._prepared_location(name) or self._delivery / f"{name}.parquet"

    def prepared(self, name: str) -> DataFrame | None:
        """Return the dimension or fact table stored in place of a raw table, or ``None`` if there is none."""
        location = self._prepared_location(name)
        return self.spark.read.parquet(location.path) if location else None

    def __getitem__(self, name: str) -> DataFrame:
        if (prepared_df := self.prepared(name)) is not None:
            return _to_raw_schema(name, prepared_df)
        return self.spark.read.schema(SCHEMAS[name].ddl).parquet(
            self.location(name).path
        )

    def optional(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its schema if it was not delivered."""
        return (
            self[name]
            if self.location(name).exists()
            else empty_table(self.spark, SCHEMAS[name].ddl)
        )

    def arrivals_path(self, name: str) -> str:
        """Return a directory or glob for a streaming file source. The path is stable across deliveries."""
        if self._prepared_location(name):
            raise ValueError(
                f"{self.folder.path} holds prepared tables, but a feed needs the arriving files"
            )
        if self._delivery != self.folder:
            return f"{self._store.deliveries().pattern()}/{name}.parquet"
        source = self.location(name)
        return (
            f"{source.path[:-1]}[{source.path[-1]}]"
            if source.is_file()
            else source.path
        )

    def require(self, *names: str) -> None:
        """Raise an error listing declared columns missing from any file of a table. Spark would read them as null."""

        def validate_columns(name: str) -> None:
            actual_columns = _columns_in_every_file(
                self.spark.read.parquet(self.location(name).path)
            )
            if self._prepared_location(name):
                require_columns(
                    PREPARED_TABLES[name].name,
                    actual_columns,
                    PREPARED_TABLES[name].columns,
                )
            else:
                require_columns(name, actual_columns, SCHEMAS[name].columns)

        run_concurrently(
            self.spark, *(partial(validate_columns, name) for name in names)
        )

    def fingerprint(self, *names: str) -> str:
        """Return a short hash that changes when a file in any of the tables is added, removed or modified."""

        def hash_file_listing(name: str) -> None:
            files_df = self.spark.read.load(
                self.location(name).path, "binaryFile", recursiveFileLookup=True
            )
            self._listings[name] = tuple(
                files_df.agg(
                    bit_xor(xxhash64("path", "length", "modificationTime"))
                ).first()
            )

        run_concurrently(
            self.spark,
            *(
                partial(hash_file_listing, name)
                for name in names
                if name not in self._listings
            ),
        )
        return hashlib.sha256(
            repr([__version__, *map(self._listings.get, names)]).encode()
        ).hexdigest()[:12]
