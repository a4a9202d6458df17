"""Incrementally apply updates, inserts and deletes of supply readings to stored tables, avoiding a full reload.

Each row records the correction that produced it, and voided readings are soft-deleted. A correction is applied
only if it is newer than the stored row, so merges are idempotent and independent of batch order. The raw
readings are loaded once; after that, new readings arrive as corrections.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from headworks.operators.aggregates import latest_per_key, union_all
from headworks.operators.joins import join_dimension, salted_join
from headworks.plans.warehouse.facts import ward_timelines, with_supply_history
from headworks.session import run_concurrently, materialize
from headworks.sources.keyed_table import KeyedTable
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

# When a reading has multiple corrections, the last one in this sort order takes precedence.
PRECEDENCE_COLUMNS = ("corrected_at", "correction_id")

READING_COLUMNS = (
    "supply_id",
    "ward_id",
    "city_id",
    "date",
    "actual_supply_mld",
    "supply_deficit_mld",
)
HISTORY_COLUMNS = ("supply_lag_1w", "supply_roll_4w_avg", "deficit_roll_4w_avg")


def open_readings_table(store: Store, name: str, initial_rows: DataFrame) -> KeyedTable:
    """Open a readings table, initializing it with ``initial_rows`` as uncorrected readings if it does not exist."""
    rows = initial_rows.selectExpr(
        "*",
        "CAST(NULL AS TIMESTAMP_NTZ) AS corrected_at",
        "bigint(NULL) AS correction_id",
        "false AS is_void",
    )
    table = KeyedTable(store, name, ["supply_id"], rows.schema)
    if not table.exists():
        table.upsert(rows)
    return table


def _drop_voided(df: DataFrame) -> DataFrame:
    return df.where(~col("is_void"))


def select_newer_corrections(corrections: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest correction for each reading, unless the existing row has the same or a newer version."""
    version = struct(*PRECEDENCE_COLUMNS)
    corrected = existing.where(col("correction_id").isNotNull())
    latest_corrections = latest_per_key(corrections, ["supply_id"], PRECEDENCE_COLUMNS)
    joined = join_dimension(
        latest_corrections, corrected, "supply_id", version.alias("_stored")
    )
    return joined.where(col("_stored").isNull() | (version > col("_stored"))).drop(
        "_stored"
    )


def merge_corrections(table: KeyedTable, corrections: DataFrame) -> None:
    """Atomically upsert one batch of corrections. Only corrected rows are written, if there are any."""
    changes = materialize(select_newer_corrections(corrections, table.read()))
    if not changes.isEmpty():
        table.upsert(changes)


def recompute_history(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the active rows that the materialized ``changes`` upsert, or whose lags and rolling means they alter.

    A reading that is voided or moved produces a tombstone in its old ward. A single shuffle by ward then serves
    to filter to the affected wards, drop superseded rows and sort the rest.
    """
    old_wards = _drop_voided(existing).select(
        "supply_id", col("ward_id").alias("old_ward")
    )
    removals = changes.join(old_wards, "supply_id").where(
        "is_void OR ward_id != old_ward"
    )
    tombstones = removals.withColumns(
        {"ward_id": col("old_ward"), "is_void": lit(True)}
    ).drop("old_ward")
    ward_changes, timelines = run_concurrently(
        existing.sparkSession,
        partial(materialize, _drop_voided(changes).unionByName(tombstones)),
        partial(ward_timelines, existing, "supply_id"),
    )

    history = struct(*HISTORY_COLUMNS)
    combined = union_all(
        [
            _drop_voided(existing)
            .withColumn("_before", history)
            .drop(*HISTORY_COLUMNS),
            ward_changes,
        ]
    )
    combined = combined if timelines.hot else combined.repartition("ward_id")
    affected = salted_join(
        combined,
        ward_changes.select("ward_id").distinct(),
        timelines.hot,
        "supply_id",
        "inner",
    )
    current = _drop_voided(
        latest_per_key(affected, ["ward_id", "supply_id"], PRECEDENCE_COLUMNS)
    )
    recomputed = with_supply_history(
        materialize(current) if timelines.hot else current, timelines
    )
    return recomputed.where(~history.eqNullSafe(col("_before")))


def refresh_supply_history(table: KeyedTable, corrections: DataFrame) -> None:
    """Apply one batch of corrections and update the lags and rolling means that depend on them.

    Only the old and new wards of corrected readings are recomputed, and only changed rows are written.
    """
    existing = table.read()
    changes = materialize(
        select_newer_corrections(corrections, existing).select(
            *READING_COLUMNS, *PRECEDENCE_COLUMNS, "is_void"
        )
    )
    if not changes.isEmpty():
        table.upsert(
            union_all([recompute_history(existing, changes), changes.where("is_void")])
        )


def supply_corrections_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge updates, inserts and deletes into the stored supply table, and return it.

    The first run loads the deduplicated readings. The correction backlog is committed in ``batches`` batches, so
    an interrupted run loses at most one. ``correction_id`` identifies the correction that produced a row, if any.
    """
    raw = RawTables(spark, input_dir)
    records = raw["supply_records"]
    corrections = raw["supply_corrections"]
    table = open_readings_table(
        Store(spark, output_dir), "corrected_supply", records.distinct()
    )
    min_id, max_id = corrections.agg(
        F.min("correction_id"), F.max("correction_id")
    ).first()
    if min_id is not None:
        stride = (max_id - min_id) // batches + 1
        for start in range(min_id, max_id + 1, stride):
            merge_corrections(
                table,
                corrections.where(
                    col("correction_id").between(start, start + stride - 1)
                ),
            )
    return _drop_voided(table.read()).select(*records.columns, "correction_id")


def fact_supply_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored supply lags and rolling means after corrections, and return them.

    The first run initializes them from the uncorrected readings. The result matches a full rebuild.
    """
    raw = RawTables(spark, input_dir)
    initial_rows = with_supply_history(raw["supply_records"].select(*READING_COLUMNS))
    table = open_readings_table(
        Store(spark, output_dir), "supply_history", initial_rows
    )
    refresh_supply_history(table, raw["supply_corrections"])
    return _drop_voided(table.read()).select(*READING_COLUMNS, *HISTORY_COLUMNS)
