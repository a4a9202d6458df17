import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from headworks.plans import warehouse
from headworks.plans.warehouse import corrections
from headworks.sources.keyed_table import KeyedTable
from headworks.sources.raw import RawTables
from headworks.sources.store import Store
from tests.support import (
    TINY,
    assert_matches_sql,
    build_input,
    collect_column,
    append_raw_rows,
    get_executed_plan,
    make_reading,
    read_job_sql,
)


def make_correction(
    correction_id: int, hour: int, record: dict, is_void: bool = False
) -> dict:
    return {
        "correction_id": correction_id,
        "corrected_at": datetime(2025, 1, 1, hour),
        "is_void": is_void,
        **record,
    }


CORRECTIONS = [
    make_correction(
        1, 9, make_reading("replaced", ward_id="W2", actual_supply_mld=7.0)
    ),
    make_correction(2, 8, make_reading("replaced", actual_supply_mld=5.0)),
    make_correction(3, 9, make_reading("withdrawn"), is_void=True),
    make_correction(4, 8, make_reading("withdrawn")),
    make_correction(5, 9, make_reading("revived"), is_void=True),
    make_correction(6, 9, make_reading("revived")),
    make_correction(7, 9, make_reading("added", actual_supply_mld=3.0)),
    make_correction(8, 9, make_reading("unknown"), is_void=True),
]
RECORDS = [
    make_reading(name, actual_supply_mld=1.0)
    for name in ("kept", "kept", "replaced", "withdrawn", "revived")
]


@pytest.mark.parametrize(
    "batches",
    [[(1, 3, 6), (2, 4, 5, 7, 8), (2, 4)], [(2, 4, 5, 8), (1, 3, 6, 7), (1, 3, 6, 7)]],
)
def test_merge_handles_out_of_order_and_replayed_batches(
    spark, tmp_path, output, batches
):
    raw = RawTables(
        spark,
        build_input(tmp_path, supply_records=RECORDS, supply_corrections=CORRECTIONS),
    )
    table = corrections.open_readings_table(
        Store(spark, output), "supply", raw["supply_records"].distinct()
    )
    table.compact_after = 1
    for ids in batches:
        corrections.merge_corrections(
            table, raw["supply_corrections"].where(col("correction_id").isin(*ids))
        )
    active_df = table.read().where("NOT is_void").select("supply_id", "correction_id")
    assert sorted(map(tuple, active_df.collect())) == [
        ("added", 7),
        ("kept", None),
        ("replaced", 1),
        ("revived", 6),
    ]


def test_rerun_completes_merge_interrupted_between_batches(spark, output, monkeypatch):
    original_upsert, calls = KeyedTable.upsert, []

    def fail_on_second_batch(table, df):
        calls.append(table)
        if len(calls) == 3:
            raise InterruptedError
        original_upsert(table, df)

    monkeypatch.setattr(KeyedTable, "upsert", fail_on_second_batch)
    with pytest.raises(InterruptedError):
        corrections.supply_corrections_merge(spark, TINY, output)
    assert not calls[0].read().where("correction_id IS NOT NULL").isEmpty()
    merged_df = corrections.supply_corrections_merge(spark, TINY, output)
    assert_matches_sql(
        merged_df, read_job_sql(warehouse, "supply_corrections_merge"), TINY
    )


def test_incremental_refresh_matches_full_rebuild_and_skips_unaffected_wards(
    spark, tmp_path, output
):
    unaffected_rows = [
        make_reading(f"other-{day}", f"2024-01-0{day}", "W3", actual_supply_mld=day)
        for day in range(1, 6)
    ]
    input_dir = build_input(tmp_path, supply_records=RECORDS + unaffected_rows)
    for batch in (CORRECTIONS[1::2], CORRECTIONS[::2], CORRECTIONS):
        append_raw_rows(tmp_path, "supply_corrections", batch)
        refreshed_df = corrections.fact_supply_refresh(spark, input_dir, output)
        assert_matches_sql(
            refreshed_df, read_job_sql(warehouse, "fact_supply_refresh"), input_dir
        )

    written_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{output}/upserts/supply_history"
    )
    assert set(collect_column(written_df, "ward_id")) == {"W1", "W2"}
    assert written_df.where(
        col("_metadata.file_path").contains("revision=00000003")
    ).isEmpty()


@pytest.mark.parametrize(
    "job", [corrections.supply_corrections_merge, corrections.fact_supply_refresh]
)
def test_rerun_writes_no_new_files(spark, tmp_path, output, job):
    input_dir = build_input(
        tmp_path, supply_records=RECORDS, supply_corrections=CORRECTIONS
    )
    job(spark, input_dir, output)
    files_before = set(Path(output).rglob("*"))
    job(spark, input_dir, output)
    assert set(Path(output).rglob("*")) == files_before


def test_refresh_shuffles_stored_rows_once(spark, configure, output):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    raw = RawTables(spark, TINY)
    history_df = corrections.with_supply_history(
        raw["supply_records"].select(*corrections.READING_COLUMNS)
    )
    stored_df = corrections.open_readings_table(
        Store(spark, output), "history", history_df
    ).read()
    changes_df = raw["supply_corrections"].select(
        *corrections.READING_COLUMNS, *corrections.PRECEDENCE_COLUMNS, "is_void"
    )
    plan_above_stored_scan = get_executed_plan(
        corrections.recompute_history(stored_df, changes_df)
    ).partition("FileScan")[0]
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan_above_stored_scan) == [
        "ward_id"
    ]
