"""Tests for entry points that write multiple tables: input validation, prepared table reuse and failure recovery."""

from functools import partial
from pathlib import Path

import pandas as pd
import pytest

from headworks.jobs import JOBS
from headworks.plans import reports, warehouse
from headworks.plans.models import anomalies, demand, severity, water_use
from headworks.plans.models.refresh import MODELS, models_run
from headworks.plans.reports.refresh import reports_run
from headworks.plans.warehouse.preprocess import preprocess_run
from headworks.plans.warehouse.training_tables import ml_sample_build
from headworks.sources.revisions import Revisions
from headworks.sources.schemas import MissingColumnsError
from headworks.sources.store import Store
from tests.support import (
    TINY,
    assert_matches_sql,
    assert_same_rows,
    build_input,
    get_latest_revision,
    append_raw_rows,
    read_export,
    read_metrics,
    read_raw,
    make_reading,
    run_concurrently,
    read_job_sql,
)


def run_with_write_failure(job, spark, input_dir, output_dir, failing_output):
    """Run a job and simulate a write failure for one output, leaving a partial part file behind."""
    original_save = Revisions.save

    def save_or_fail(revisions, writer, tag=None):
        if revisions.folder.path.endswith(failing_output):
            (revisions.next(tag) / "part-00000").write_text(
                "half a file, made up for the test"
            )
            raise InterruptedError
        return original_save(revisions, writer, tag)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Revisions, "save", save_or_fail)
        job(spark, input_dir, output_dir)


def assert_each_output_was_written_once(output_dir):
    dataset_dirs = [
        marker.parent.parent for marker in Path(output_dir).rglob("_SUCCESS")
    ]
    assert len(dataset_dirs) == len(set(dataset_dirs))


@pytest.mark.parametrize("job", [preprocess_run, reports_run])
def test_missing_columns_are_reported_before_any_write(spark, tmp_path, output, job):
    wards = read_raw(TINY, "wards").drop_columns(["ward_type", "has_slum_pocket"])
    with pytest.raises(
        MissingColumnsError,
        match="wards lacks required columns: ward_type, has_slum_pocket",
    ):
        job(spark, build_input(tmp_path, TINY, wards=wards), output)
    assert not Path(output).exists()


def test_preprocessing_resumes_after_write_failure(spark, messy_input, output):
    store = Store(spark, output)
    run_with_write_failure(
        preprocess_run, spark, messy_input, output, "tables/fact_supply"
    )
    assert store.read_table("fact_supply") is None

    report = {
        row.table_name: row
        for row in preprocess_run(spark, messy_input, output).collect()
    }

    assert_each_output_was_written_once(output)
    assert len(report) == 10 and all(row.size_bytes > 0 for row in report.values())
    passthrough_sources = {
        "dim_sources": "water_sources",
        "dim_population": "population_growth",
        "dim_tariff": "water_tariff",
    }
    for name, row in report.items():
        stored_table = store.read_table(name).toArrow()
        assert (row.row_count, row.column_count) == stored_table.shape
        if name in passthrough_sources:
            assert (
                stored_table.shape
                == read_raw(messy_input, passthrough_sources[name]).shape
            )
        else:
            assert_matches_sql(
                stored_table, read_job_sql(warehouse, f"{name}_build"), messy_input
            )
    sample_df = ml_sample_build(spark, messy_input)
    assert_same_rows(
        store.read_table("ml_sample").select(*sample_df.columns), sample_df
    )


def test_empty_input_gives_empty_reports(spark, empty_input):
    assert [row.row_count for row in reports_run(spark, empty_input).collect()] == [
        0
    ] * 9


@pytest.mark.parametrize(
    ("job", "table", "lost"),
    [
        ("preprocess_run", "wards", "has_slum_pocket"),
        ("reports_run", "wards", "has_slum_pocket"),
        ("models_run", "wards", "has_slum_pocket"),
        ("ward_access_clusters", "wards", "has_slum_pocket"),
        ("complaint_volume_intervals", "supply_disruptions", "cause"),
        ("drought_risk_forecast", "rainfall_data", "rainy_days"),
    ],
)
def test_missing_column_in_single_file_fails_job(spark, tmp_path, job, table, lost):
    input_dir = tmp_path / "with space"
    rows = read_raw(TINY, table)
    build_input(input_dir, TINY, **{table: rows[:5]})
    for batch in (rows[5:10].drop_columns(lost), rows[10:]):
        append_raw_rows(input_dir, table, batch)
    with pytest.raises(
        MissingColumnsError, match=f"{table} lacks required columns: {lost}$"
    ):
        JOBS[job](spark, str(input_dir))


def count_revisions(output_dir) -> dict[str, int]:
    return {
        table_dir.name: len(list(table_dir.iterdir()))
        for table_dir in Path(output_dir, "tables").iterdir()
    }


def test_fact_tables_are_rebuilt_only_when_their_inputs_change(spark, tmp_path, output):
    input_dir = build_input(tmp_path, TINY)
    preprocess_run(spark, input_dir, output)
    counts_before = dict(reports_run(spark, input_dir, output).collect())
    assert set(count_revisions(output).values()) == {1}

    append_raw_rows(
        tmp_path, "supply_records", [make_reading("new", city_id="new city")]
    )
    counts_after = dict(reports_run(spark, input_dir, output).collect())
    assert (
        count_revisions(output)["fact_supply"],
        count_revisions(output)["fact_disruptions"],
    ) == (2, 1)
    assert (
        counts_after["city_health_scorecard"]
        == counts_before["city_health_scorecard"] + 1
    )


@pytest.fixture(scope="module")
def prepared(spark, messy_input, tmp_path_factory) -> str:
    prepared_dir = str(tmp_path_factory.mktemp("prepared"))
    preprocess_run(spark, messy_input, prepared_dir)
    return prepared_dir


def test_reports_match_reference_sql_using_only_prepared_tables(
    spark, messy_input, prepared
):
    def check_report(job: str) -> None:
        assert_matches_sql(
            JOBS[job](spark, prepared), read_job_sql(reports, job), messy_input
        )

    jobs = (path.stem for path in (Path(reports.__file__).parent / "sql").iterdir())
    for future in run_concurrently(
        {job: partial(check_report, job) for job in jobs}
    ).values():
        future.result()


def test_rejected_forecast_fails_models_run_and_rerun_refits_only_that_model(
    spark, messy_input, prepared, output
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        demand.ForecastRejectedError
    ):
        patch.setattr(demand, "MAX_MAPE_PCT", 0)
        models_run(spark, messy_input, output, prepared)
    assert Store(spark, output).read_table(demand.CITY_FORECAST) is None
    assert set(read_export(output, "model_scores").output_name) == set(MODELS) - {
        demand.CITY_FORECAST
    }

    scores_pdf = models_run(spark, prepared, output).toPandas().set_index("output_name")
    rewritten_tables = {
        name for name, count in count_revisions(output).items() if count > 1
    }
    assert rewritten_tables == {"city_demand_forecast_metrics", "model_scores"}
    assert set(count_revisions(prepared).values()) == {
        1
    } and "fact_demand" not in count_revisions(output)

    assert set(scores_pdf.index) == set(MODELS) and (scores_pdf > 0).all(axis=None)
    assert (
        scores_pdf.score["pipe_burst_risk"]
        == read_metrics(output, "pipe_burst_risk").value.auc
    )
    for job in (
        "city_demand_forecast",
        "lpcd_forecast_by_ward_type",
        "ward_access_clusters",
    ):
        expected_df = JOBS[job](spark, messy_input)
        assert_same_rows(Store(spark, output).read_table(job), expected_df)
        assert scores_pdf.row_count[job] == expected_df.count()


def test_missing_feature_in_prepared_table_fails_before_training(
    spark, tmp_path, output
):
    prepared_store = Store(spark, str(tmp_path / "prepared"))
    assert (
        models_run(
            spark, TINY, output, prepared_store.root.path, ["pipe_burst_risk"]
        ).count()
        == 1
    )
    prepared_store.write_table(
        "fact_demand", prepared_store.read_table("fact_demand").drop("demand_lag_2w")
    )
    with pytest.raises(
        MissingColumnsError, match="fact_demand lacks required columns: demand_lag_2w"
    ):
        models_run(spark, prepared_store.root.path, output)
    assert count_revisions(output)["pipe_burst_risk"] == 1


def test_classifiers_skip_materializing_prepared_facts_and_compress_large_outputs(
    spark, prepared, output, monkeypatch
):
    for module in (anomalies, severity):
        monkeypatch.delattr(module, "materialize")
    assert not anomalies.supply_anomaly_detection(spark, prepared, output).isEmpty()
    predictions_pdf = severity.deficit_severity_classifier(
        spark, prepared, output
    ).toPandas()
    part_files = get_latest_revision(output, "csv", severity.SEVERITY_PREDICTIONS).glob(
        "part-*.csv.gz"
    )
    assert sorted(pd.concat(map(pd.read_csv, part_files)).supply_id) == sorted(
        predictions_pdf.supply_id
    )
    assert list(
        get_latest_revision(prepared, "tables", "fact_supply").glob(
            "part-*.zstd.parquet"
        )
    )


def test_water_use_metrics_from_prepared_fact_match_raw_without_copying(
    spark, messy_input, prepared, tmp_path
):
    def compute_metrics(input_dir: str, output_dir: Path) -> pd.DataFrame:
        water_use.lpcd_forecast_by_ward_type(
            spark, input_dir, str(output_dir), last_training_year=2022
        )
        return (
            read_export(output_dir, "lpcd_forecast_by_ward_type_metrics")
            .set_index("ward_type")
            .sort_index()
        )

    expected_pdf = compute_metrics(messy_input, tmp_path / "from_raw")
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(water_use, "use_examples")
        pd.testing.assert_frame_equal(
            compute_metrics(prepared, tmp_path / "from_prepared"),
            expected_pdf,
            rtol=1e-7,
        )
