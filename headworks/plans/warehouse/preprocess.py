"""Build all prepared tables from the ten raw tables in a single run.

Each prepared table is tagged with a fingerprint of its source files. Later runs rebuild it only if those files
have changed, which also lets an interrupted run resume.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from headworks.operators.aggregates import union_all
from headworks.plans.warehouse.star_schema import STAR_TABLES
from headworks.plans.warehouse.training_tables import build_model_sample
from headworks.session import run_concurrently
from headworks.sources.raw import RawTables
from headworks.sources.schemas import RAW_TABLES
from headworks.sources.store import Store


def build_if_stale(
    raw: RawTables,
    store: Store,
    name: str,
    sources: Sequence[str],
    build: Callable[[], DataFrame],
) -> DataFrame:
    """Build and write a table, or read the stored one if the fingerprint of its ``sources`` is unchanged."""
    tagged_store = Store(store.spark, store.root.path, raw.fingerprint(*sources))
    return (
        tagged_store.read_table(name)
        if tagged_store.is_finished(name)
        else tagged_store.write_table(name, build())
    )


def prepare_tables(raw: RawTables, store: Store, *names: str) -> dict[str, DataFrame]:
    """Return scans of the named star schema tables, building missing or stale ones concurrently."""

    def prepare_table(name: str) -> DataFrame:
        table = STAR_TABLES[name]
        if (prepared := raw.prepared(table.sources[0])) is not None:
            return prepared
        return build_if_stale(
            raw, store, name, table.sources, partial(table.build, raw)
        )

    # List all files before reading any, so a file that arrives mid-run triggers a rebuild on the next run.
    raw.fingerprint(*{source for name in names for source in STAR_TABLES[name].sources})
    return dict(
        zip(
            names,
            run_concurrently(
                raw.spark, *(partial(prepare_table, name) for name in names)
            ),
        )
    )


def preprocess_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seven dimensions, the three facts and the model sample, and return a summary.

    All inputs are validated before anything is written. The output directory can then be used as the input of any
    report or model. Returns the row count, column count and size in bytes of each dimension and fact.
    """
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    raw.require(*RAW_TABLES)
    tables = prepare_tables(raw, store, *STAR_TABLES)
    sample_sources = (*STAR_TABLES["fact_demand"].sources, "supply_records")
    build_if_stale(
        raw,
        store,
        "ml_sample",
        sample_sources,
        lambda: build_model_sample(tables["fact_demand"], tables["fact_supply"]),
    )

    def get_size_bytes(name: str) -> int:
        return (
            store.revisions("tables", name).current()
            or raw.location(STAR_TABLES[name].sources[0])
        ).size_bytes()

    return union_all(
        table.select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(table.columns)).alias("column_count"),
            lit(get_size_bytes(name)).cast("bigint").alias("size_bytes"),
        )
        for name, table in tables.items()
    )
