"""Storage for job outputs: typed tables, CSV exports and JSON documents.

    <root>/tables/<name>/revision=N/       Parquet, for downstream jobs
    <root>/appends/<name>/revision=N/      Parquet, append-only; the table is the union of all revisions
    <root>/snapshots/<name>/revision=N/    Parquet, a point-in-time snapshot of a keyed table
    <root>/upserts/<name>/...              Parquet, rows upserted since a snapshot
    <root>/deliveries/raw/revision=N/      Parquet, all raw tables from one CSV delivery
    <root>/csv/<name>/revision=N/          CSV with headers, for analysts and dashboards
    <root>/documents/<name>/revision=N/    JSON Lines, partitioned by city

Writes become visible to readers atomically; see :mod:`headworks.sources.revisions`.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from headworks.functions.numeric import round_columns
from headworks.session import fresh_shared_folder
from headworks.sources.csv_files import csv_reader, csv_writer
from headworks.sources.database import replace_database_table
from headworks.sources.files import Location
from headworks.sources.revisions import (
    Revisions,
    is_complete,
    mark_complete,
    get_revision_tag,
)

log = logging.getLogger(__name__)

OUTPUT_SETTING = "spark.headworks.output.dir"

# Output kinds where each new revision supersedes the previous ones.
OVERWRITTEN_KINDS = ("tables", "csv", "documents", "scripts", "deliveries")

# A snapshot is stale without its upserts, so it is stored separately from tables that can be read directly.
SNAPSHOTS = "snapshots"

# Spark omits partition columns from data files, so documents are partitioned by a copy of city_id.
_CITY_PARTITION_COLUMN = "city_folder"

# Level 3 writes almost twice as fast as gzip's default, and the files are less than a third larger.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}
_DOCUMENT_OPTIONS = {"ignoreNullFields": False, **_GZIP_OPTIONS}

# Fact tables are about a third smaller than with Spark's default codec.
TABLE_CODEC = "zstd"


class Store:
    """Reads and writes named outputs under one root directory.

    The root is ``output_dir``, falling back to the ``spark.headworks.output.dir`` setting and then to a new
    directory under ``spark.checkpoint.dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        run_tag: str | None = None,
    ):
        root_dir = output_dir or spark.conf.get(OUTPUT_SETTING, None)
        self.spark = spark
        self.root = (
            Location(spark, str(root_dir))
            if root_dir
            else fresh_shared_folder(spark, "output")
        )
        self._run_tag = run_tag

    def revisions(self, kind: str, name: str) -> Revisions:
        return Revisions(self.root / kind / name)

    def deliveries(self) -> Revisions:
        return self.revisions("deliveries", "raw")

    def _save(self, kind: str, name: str, writer: DataFrameWriter) -> Location:
        revision = self.revisions(kind, name).save(writer, self._run_tag)
        log.info("%s is in %s", name, revision.path)
        return revision

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files."""
        revision = self._save(
            "tables",
            name,
            df.write.format("parquet").option("compression", TABLE_CODEC),
        )
        return self.spark.read.schema(df.schema).parquet(revision.path)

    def write_table_by_city(
        self, name: str, df: DataFrame, sort_by: Sequence[Column | str]
    ) -> Location:
        """Overwrite a table, partitioned by city and sorted so that Parquet statistics enable data skipping."""
        return self._save(
            "tables",
            name,
            _build_partitioned_writer(df, "city_id", sort_by).format("parquet"),
        )

    def read_table(self, name: str, schema: str | None = None) -> DataFrame | None:
        """Read the current revision of a table, or return None if it was never written."""
        revision = self.revisions("tables", name).current()
        return (
            self.spark.read.load(revision.path, "parquet", schema) if revision else None
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Write rows to an append-only table and read back only those rows."""
        return self.spark.read.schema(df.schema).parquet(
            self._save("appends", name, df.write.format("parquet")).path
        )

    def read_appends(self, name: str, schema: StructType) -> DataFrame:
        revisions = self.revisions("appends", name).complete()
        return self.spark.read.schema(schema).parquet(
            *(revision.path for revision in revisions)
        )

    def append_new_rows(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Append rows whose key is not yet in the table, and return the full table."""
        is_new_table = self.revisions("appends", name).current() is None
        self.append(
            name,
            (
                df
                if is_new_table
                else df.join(self.read_appends(name, df.schema), key, "left_anti")
            ),
        )
        return self.read_appends(name, df.schema)

    def is_finished(self, name: str) -> bool:
        """Return whether the run being resumed has already written this table."""
        return self.revisions("tables", name).written_by(self._run_tag) is not None

    def write_csv(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[str] = (),
        gzipped: bool = False,
    ) -> Location:
        """Overwrite an export as a directory of CSV files with headers, globally sorted if ``order_by`` is given."""
        writer = csv_writer(df.orderBy(*order_by) if order_by else df)
        return self._save(
            "csv", name, writer.options(**_GZIP_OPTIONS) if gzipped else writer
        )

    def read_csv(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a small CSV export, such as model metrics. Without a schema, all columns are strings."""
        return csv_reader(self.spark).csv(
            self.revisions("csv", name).current().path, schema, multiLine=True
        )

    def publish(
        self,
        name: str,
        df: DataFrame,
        *,
        decimals: int | Mapping[str, int] | None = None,
        order_by: Sequence[str] = (),
        database: bool = False,
    ) -> DataFrame:
        """Compute a report once and write it to a table, to CSV and, optionally, to the database.

        The returned table keeps full precision. The CSV and database exports are rounded to ``decimals``.
        """
        stored_df = self.write_table(name, df)
        export_df = (
            stored_df if decimals is None else round_columns(stored_df, decimals)
        )
        self.write_csv(name, export_df, order_by)
        if database:
            replace_database_table(name, export_df)
        return stored_df

    def write_documents(
        self, name: str, df: DataFrame, sort_by: Sequence[str] = ()
    ) -> Location:
        """Overwrite a collection with one JSON document per row, partitioned by city and sorted by ``sort_by``."""
        writer = _build_partitioned_writer(
            df.withColumn(_CITY_PARTITION_COLUMN, col("city_id")),
            _CITY_PARTITION_COLUMN,
            sort_by,
        )
        return self._save(
            "documents", name, writer.format("json").options(**_DOCUMENT_OPTIONS)
        )

    def read_documents(
        self, name: str, schema: StructType | str, city_id: str | None = None
    ) -> DataFrame:
        """Read a collection with its declared schema, pruning to one partition if ``city_id`` is given."""
        revision = self.revisions("documents", name).current()
        if revision is None:
            raise FileNotFoundError(f"No documents named {name} in {self.root.path}")
        document_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        partitioned_schema = StructType(list(document_schema)).add(
            _CITY_PARTITION_COLUMN, "string"
        )
        documents = self.spark.read.schema(partitioned_schema).json(
            revision.path, mode="FAILFAST"
        )
        if city_id is not None:
            documents = documents.where(col(_CITY_PARTITION_COLUMN) == city_id)
        return documents.drop(_CITY_PARTITION_COLUMN)

    def upserts(self, name: str, snapshot: Location) -> Revisions:
        """Return the upsert batches written to a table after the given snapshot."""
        return self.revisions(
            "upserts", f"{name}/after-{snapshot.name.replace('=', '-')}"
        )

    def superseded(self) -> Iterator[Location]:
        """Yield directories that new readers no longer use, so that a retention process can expire them."""
        for kind in (*OVERWRITTEN_KINDS, SNAPSHOTS):
            for output in (self.root / kind).children():
                for revision in Revisions(output).superseded():
                    yield revision
                    compacted_upserts_dir = self.upserts(output.name, revision).folder
                    if kind == SNAPSHOTS and compacted_upserts_dir.exists():
                        yield compacted_upserts_dir

    @contextmanager
    def resumable_run(self, name: str, input_fingerprint: str) -> Iterator[Store]:
        """Yield a view of the store that skips outputs this run wrote before it was interrupted.

        A run is resumed only if it never completed and its input is unchanged. Otherwise a new run starts
        and overwrites every output.
        """
        runs = self.revisions("runs", name)
        run = next(reversed(runs.started()), None)
        if (
            run is None
            or is_complete(run)
            or not get_revision_tag(run).startswith(input_fingerprint)
        ):
            run = runs.next(f"{input_fingerprint}-{uuid.uuid4().hex[:8]}")
            (run / "_STARTED").write_text("")
        else:
            log.info("Resuming %s", run.path)
        yield Store(self.spark, self.root.path, get_revision_tag(run))
        mark_complete(run)


def _build_partitioned_writer(
    df: DataFrame, partition_column: str, sort_by: Sequence[Column | str]
) -> DataFrameWriter:
    """Build a writer that produces few sorted files per partition. Rebalancing splits large partitions across tasks."""
    sorted_df = df.hint("rebalance", partition_column).sortWithinPartitions(
        partition_column, *sort_by
    )
    return sorted_df.write.partitionBy(partition_column)
