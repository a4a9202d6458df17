"""Test that streaming jobs match batch results across restarts with out-of-order, duplicate and skewed input."""

from collections import Counter
from functools import partial
from pathlib import Path

import pytest

from headworks import streaming
from headworks.jobs import JOBS, JOBS_BY_AREA
from headworks.operators import joins, skew
from headworks.plans.warehouse.deliveries import export_csv_delivery, load_csv_delivery
from headworks.sources.keyed_table import KeyedTable
from headworks.sources.store import Store
from headworks.streaming import matching, supply
from headworks.streaming.feed import BATCH_BYTES_SETTING, Feed
from tests.support import (
    SMALL,
    TINY,
    assert_matches_sql,
    build_input,
    collect_column,
    append_raw_rows,
    connect_duckdb,
    compute_pairwise_auc,
    read_raw,
    make_reading,
    run_concurrently,
    read_job_sql,
)

EXACT_STREAMING_JOBS = (
    "stream_demand_supply_match",
    "stream_supply_alerts",
    "stream_city_monthly_supply",
    "stream_ward_status",
    "stream_disruption_audit",
)
STREAMING_INPUT_TABLES = ("supply_records", "daily_demand", "supply_disruptions")


def read_part_files(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("part-*")}


@pytest.fixture(scope="module")
def restarted(spark, skewed_input, tmp_path_factory):
    """Run all streaming jobs on a third of the rows, then restart them to process the rest in two micro-batches."""
    input_dir = tmp_path_factory.mktemp("arrivals")
    output = tmp_path_factory.mktemp("feeds")
    tables = {name: read_raw(skewed_input, name) for name in STREAMING_INPUT_TABLES}
    splits = [
        {name: rows.take(list(range(i, len(rows), 3))) for name, rows in tables.items()}
        for i in range(3)
    ]
    jobs = {
        job.__name__: partial(job, spark, str(input_dir), str(output))
        for job in JOBS_BY_AREA["streaming"]
    }

    build_input(input_dir, skewed_input, **splits[0])
    for first_run in run_concurrently(jobs).values():
        first_run.result()
    files_before = read_part_files(output)
    for split in splits[1:]:
        for name, rows in split.items():
            append_raw_rows(input_dir, name, rows)
    spark.conf.set(BATCH_BYTES_SETTING, 1)
    results = run_concurrently(jobs)
    spark.conf.unset(BATCH_BYTES_SETTING)
    return results, output, files_before


@pytest.mark.parametrize("job", EXACT_STREAMING_JOBS)
def test_restarted_stream_matches_batch_result(restarted, skewed_input, job):
    results, _, _ = restarted
    assert_matches_sql(
        results[job].result(), read_job_sql(streaming, job), skewed_input
    )


def test_restart_does_not_rewrite_files_or_retrain_model(restarted):
    _, output, files_before = restarted
    assert files_before.items() < read_part_files(output).items()
    assert len(list((output / "models" / "tanker_scoring").iterdir())) == 1
    assert (
        output / "streams" / "disruption_audit" / "checkpoint" / "commits" / "2"
    ).exists()


def test_readings_are_scored_exactly_once_and_consistently_across_batches(
    restarted, skewed_input
):
    results, _, _ = restarted
    scored = (
        connect_duckdb(skewed_input, scores=results["stream_tanker_scoring"].result())
        .sql(
            """SELECT tanker_probability, model_flag, supply_id, is_tanker_supplement AS sent, year(r.date) AS year,
            [supply_deficit_mld, hours_of_supply, supply_efficiency_pct, if(has_slum_pocket, 1, 0)]::VARCHAR AS features
        FROM (
            SELECT DISTINCT * FROM supply_records
            WHERE year(date) >= 2024 AND supply_deficit_mld + hours_of_supply + supply_efficiency_pct IS NOT NULL
        ) r
        LEFT JOIN wards USING (ward_id) FULL JOIN scores USING (supply_id)"""
        )
        .df()
    )
    assert (
        scored.supply_id.is_unique
        and scored.year.notna().all()
        and scored.tanker_probability.between(0, 1).all()
    )
    assert (scored.model_flag == (scored.tanker_probability >= 0.35)).all()
    assert scored.groupby("features").tanker_probability.nunique().max() == 1
    labelled = scored.dropna(subset="sent")
    assert compute_pairwise_auc(labelled.sent, labelled.tanker_probability) >= 0.8


@pytest.mark.parametrize("job", ["stream_city_monthly_supply", "stream_ward_status"])
def test_replaying_uncommitted_batch_is_idempotent(spark, output, job):
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise InterruptedError("stopped before the commit")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped before the commit"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        JOBS[job](spark, TINY, output)
    assert_matches_sql(
        JOBS[job](spark, TINY, output), read_job_sql(streaming, job), TINY
    )


def test_streaming_job_restores_session_config_and_stops_queries(spark):
    original_conf = spark.conf.getAll
    JOBS["stream_disruption_audit"](spark, TINY)
    assert spark.conf.getAll == original_conf and not spark.streams.active


def test_streams_resume_after_second_csv_delivery(spark, tmp_path, output):
    input_dir = str(tmp_path / "loaded")
    partial_tables = {
        name: (rows := read_raw(TINY, name))[: len(rows) // 2]
        for name in STREAMING_INPUT_TABLES
    }
    for i, source_dir in enumerate(
        [build_input(tmp_path / "half", TINY, **partial_tables), TINY]
    ):
        export_csv_delivery(spark, source_dir, str(tmp_path / f"delivery{i}"))
        load_csv_delivery(spark, str(tmp_path / f"delivery{i}"), input_dir)
        futures = run_concurrently(
            {
                job.__name__: partial(job, spark, input_dir, output)
                for job in JOBS_BY_AREA["streaming"]
            }
        )
        results = {job: future.result() for job, future in futures.items()}
    for job in EXACT_STREAMING_JOBS:
        assert_matches_sql(results[job], read_job_sql(streaming, job), TINY)
    scored_ids = collect_column(results["stream_tanker_scoring"], "supply_id")
    assert len(set(scored_ids)) == len(scored_ids) > 0


def test_salts_new_hot_keys_and_evicts_matched_readings_from_state(
    spark, tmp_path, output, monkeypatch
):
    def run_and_count() -> tuple[int, int]:
        matches_df = matching.stream_demand_supply_match(spark, input_dir, output)
        return matches_df.count(), job.own_store().read_table(matching.WAITING).count()

    salted_keys = []
    original_join = matching.salted_join
    monkeypatch.setattr(
        matching,
        "salted_join",
        lambda *args: salted_keys.append(list(args[2].values)) or original_join(*args),
    )
    input_dir = build_input(
        tmp_path,
        supply_records=[
            make_reading(f"early{i}", demand_id=f"D{i}") for i in range(20_000)
        ],
    )
    job = Feed(spark, "demand_supply_match", input_dir, output)
    assert run_and_count() == (0, 20_000)

    append_raw_rows(
        tmp_path,
        "supply_records",
        [make_reading(f"late{i}", demand_id="D7") for i in range(1500)],
    )
    append_raw_rows(
        tmp_path, "daily_demand", [{"demand_id": f"D{i}"} for i in range(1, 20_000)]
    )
    assert job.hot_keys("supply_records", "demand_id").values == ["D7"]
    assert run_and_count() == (21_499, 1)
    append_raw_rows(
        tmp_path,
        "supply_records",
        [make_reading(f"later{i}", demand_id="D8") for i in range(1500)],
    )
    assert run_and_count() == (22_999, 1) and (salted_keys[0], salted_keys[-1]) == (
        [],
        ["D8"],
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [-1, 10**9], ids=["shuffled", "broadcast"]
)
def test_heavily_duplicated_record_is_deduplicated_per_file(
    spark, tmp_path, output, configure, monkeypatch, max_broadcast_bytes
):
    def run_and_count() -> Counter:
        job = Feed(spark, "thinned", input_dir, output)
        ids_df = job.arrivals("supply_records").select("supply_id")
        return Counter(
            collect_column(
                job.append(job.thin_copies(ids_df, "supply_records")), "supply_id"
            )
        )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    input_dir = build_input(tmp_path, supply_records=[make_reading("quiet")] * 2)
    assert run_and_count() == {"quiet": 2}
    for other_id in ("before", "after"):
        append_raw_rows(
            tmp_path,
            "supply_records",
            [make_reading(other_id), *[make_reading("flood")] * 25_000],
        )
    assert run_and_count() == {"quiet": 2, "before": 1, "after": 1, "flood": 2}


def test_interrupted_matching_job_recovers_without_duplicates(spark, output):
    def fail_write(*_):
        raise InterruptedError("stopped before the waiting readings")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped before the waiting"
    ):
        patch.setattr(Store, "write_table", fail_write)
        matching.stream_demand_supply_match(spark, TINY, output)
    matches_df = matching.stream_demand_supply_match(spark, TINY, output)
    assert_matches_sql(
        matches_df, read_job_sql(streaming, "stream_demand_supply_match"), TINY
    )


def test_partition_count_scales_with_batch_size(spark, monkeypatch):
    partition_sizes = []
    original_merge = supply.merge_recent_readings

    def record_sizes_and_merge(batch_df, state):
        partition_sizes.extend(
            Counter(
                collect_column(
                    batch_df.selectExpr("spark_partition_id() AS task", "*"), "task"
                )
            ).values()
        )
        return original_merge(batch_df, state)

    monkeypatch.setattr(skew, "MAX_DISTINCT_ROWS_PER_TASK", 500)
    monkeypatch.setattr(supply, "merge_recent_readings", record_sizes_and_merge)
    assert_matches_sql(
        supply.stream_ward_status(spark, SMALL),
        read_job_sql(streaming, "stream_ward_status"),
        SMALL,
    )
    assert max(partition_sizes) < sum(partition_sizes) / 10
