"""Load, export and profile full CSV deliveries of the ten raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from headworks.operators.aggregates import union_all
from headworks.operators.quality import profile_columns
from headworks.session import run_concurrently
from headworks.sources.csv_files import (
    csv_writer,
    read_csv,
    require_columns_in_every_file,
)
from headworks.sources.files import Location
from headworks.sources.raw import RawTables
from headworks.sources.schemas import RAW_TABLES
from headworks.sources.store import Store


def _csv_path(delivery_dir: str, name: str) -> str:
    return f"{delivery_dir}/{name}.csv"


def _profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        profile_columns(table).select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )


def export_csv_delivery(spark: SparkSession, input_dir: str, delivery_dir: str) -> None:
    """Write the ten raw tables to new ``<name>.csv`` directories, in the format a utility would deliver."""
    raw = RawTables(spark, input_dir)
    export_tasks = (
        partial(csv_writer(raw[name]).save, _csv_path(delivery_dir, name))
        for name in RAW_TABLES
    )
    run_concurrently(spark, *export_tasks)


def load_csv_delivery(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a delivery's ten ``<name>.csv`` files or directories into typed raw tables, and profile them.

    Rows are loaded as is, including duplicates, except that empty strings become null. All tables are replaced
    atomically, so a rejected delivery changes none of them. The output directory can then be used as the input of
    any other job; feeds read all of its deliveries, while other jobs read only the latest.
    """
    store = Store(spark, output_dir)

    def load_table(name: str, target_dir: Location) -> None:
        read_args = spark, _csv_path(input_dir, name), RAW_TABLES[name]
        try:
            read_csv(*read_args).write.parquet((target_dir / f"{name}.parquet").path)
        except (Py4JJavaError, PySparkException):
            require_columns_in_every_file(*read_args)
            raise

    with store.deliveries().staged() as staging_dir:
        run_concurrently(
            spark, *(partial(load_table, name, staging_dir) for name in RAW_TABLES)
        )
    return raw_table_profile(spark, store.root.path)


def raw_table_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows, nulls and characters of every raw column, for comparing deliveries."""
    raw = RawTables(spark, input_dir)
    return _profile_tables({name: raw[name] for name in RAW_TABLES})
