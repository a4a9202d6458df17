import os
from datetime import date

import numpy as np
import pandas as pd
import pytest

from headworks.plans import warehouse
from headworks.plans.warehouse import (
    archives,
    deliveries,
    facts,
    star_schema,
    training_tables,
    uploads,
)
from headworks.sources.raw import RawTables
from headworks.sources.schemas import RAW_TABLES, MissingColumnsError
from headworks.sources.store import Store
from tests.support import (
    SMALL,
    TINY,
    assert_matches_sql,
    assert_same_rows,
    build_input,
    collect_column,
    get_latest_revision,
    append_raw_rows,
    connect_duckdb,
    get_executed_plan,
    read_export,
    read_job_sql,
)

VALID_LINE = "S1,D1,W1,C1,2025-01-31,1.5,2,0.5,75,-8.25e0,3E+1,SRC1,TRUE"

# Synthetic valid and malformed CSV lines, each paired with its expected status.
UPLOADED_LINES = [
    (VALID_LINE, "ok"),
    (VALID_LINE, "ok"),
    ("S1,,W1,C1,2024-02-29,,,,,,,,", "ok"),
    (None, "blank"),
    ("", "blank"),
    ("supply_id,demand_id", "header"),
    (" ", "bad_field_count"),
    (VALID_LINE + ",", "bad_field_count"),
    (VALID_LINE.replace("W1", "").replace("1.5", "x"), "missing_key"),
    *(
        (VALID_LINE.replace("2025-01-31", day), "bad_value")
        for day in ("2025-02-30", "2025-1-31", "0000-01-01")
    ),
    *(
        (VALID_LINE.replace("1.5", x), "bad_value")
        for x in ("NaN", "1e999", "+1", ".5", "1.", " 1", "1d", "१")
    ),
    *(
        (VALID_LINE.replace("TRUE", flag), "bad_value")
        for flag in ("yes", "1", "true\n", "falſe")
    ),
]


def test_csv_delivery_round_trips_to_readable_raw_tables(
    spark, messy_input, tmp_path, output
):
    deliveries.export_csv_delivery(spark, messy_input, str(tmp_path))
    assert (
        deliveries.load_csv_delivery(spark, str(tmp_path), output)
        .select("table_name")
        .distinct()
        .count()
        == 10
    )
    for name in RAW_TABLES:
        assert_same_rows(
            RawTables(spark, output)[name],
            RawTables(spark, messy_input)[name].replace("", None),
        )


def test_file_with_missing_columns_is_reported_and_leaves_tables_unchanged(
    spark, messy_input, tmp_path, output
):
    deliveries.export_csv_delivery(spark, TINY, str(tmp_path / "earlier"))
    initial_profile = deliveries.load_csv_delivery(
        spark, str(tmp_path / "earlier"), output
    ).toArrow()
    deliveries.export_csv_delivery(spark, messy_input, str(tmp_path))
    header = ",".join(RAW_TABLES["wards"].columns[:-2])
    (tmp_path / "wards.csv" / "short.csv").write_text(
        f"{header}\nW1,C1,1,a,b,2,3,4,5\n"
    )
    with pytest.raises(
        MissingColumnsError,
        match="short.csv lacks .*: metered_connections_pct, has_slum_pocket",
    ):
        deliveries.load_csv_delivery(spark, str(tmp_path), output)
    assert_same_rows(deliveries.raw_table_profile(spark, output), initial_profile)
    arrivals_df = spark.read.parquet(
        RawTables(spark, output).arrivals_path("supply_records")
    )
    assert arrivals_df.count() == RawTables(spark, TINY)["supply_records"].count()


def test_uploaded_lines_are_loaded_or_quarantined_once(spark, tmp_path, output):
    lines = [
        {
            "line_id": i,
            "file_name": "upload.csv",
            "line_number": i + 1,
            "line_text": text,
        }
        for i, (text, _) in enumerate(UPLOADED_LINES)
    ]
    for batch in (lines[::2], lines[1::2]):
        append_raw_rows(tmp_path, "supply_csv_lines", batch)
        result = (
            uploads.supply_csv_ingest(spark, str(tmp_path), output)
            .orderBy("line_id")
            .collect()
        )

    assert [row.status for row in result] == [status for _, status in UPLOADED_LINES]
    assert result[0][2:] == (
        "S1",
        "D1",
        "W1",
        "C1",
        date(2025, 1, 31),
        1.5,
        2,
        0.5,
        75,
        -8.25,
        30,
        "SRC1",
        True,
    )
    assert all(set(row[2:]) == {None} for row in result if row.status != "ok")
    quarantine_df = spark.read.parquet(
        f"{output}/appends/supply_uploads_quarantine"
    ).orderBy("line_number")
    assert [
        (row.line_text, row.reason) for row in quarantine_df.collect()
    ] == UPLOADED_LINES[3:]


def test_duplicate_pipe_and_rainfall_join_keys_do_not_fan_out_demand_fact(
    spark, tmp_path
):
    location = {"ward_id": "W1", "city_id": "C1"}
    period = {"year": 2024, "month": 1}
    input_dir = build_input(
        tmp_path,
        daily_demand=[
            {"demand_id": "D1", "date": date(2024, 1, 5), **location, **period}
        ],
        infrastructure=[
            {"infra_id": f"I{i}", "pipe_age_years": i, **location} for i in (1, 2)
        ],
        rainfall_data=[
            {"rain_id": f"R{i}", "rainfall_mm": i, **location, **period} for i in (1, 2)
        ],
    )
    (row,) = facts.demand_fact(RawTables(spark, input_dir)).collect()
    assert (row.pipe_age_years, row.rainfall_mm) == (2, 2)
    assert (
        row.city_name,
        row.ward_type,
        row.ward_type_encoded,
        row.demand_roll_4w_std,
    ) == ("", "", -1, 0)


def test_ml_sample_is_uniform_imputed_and_scaled(spark, skewed_input, output):
    sample_df = training_tables.ml_sample_build(spark, skewed_input, output)
    connection = connect_duckdb(skewed_input, drawn=sample_df)
    demand_pdf, supply_pdf = (
        connection.sql(read_job_sql(warehouse, f"fact_{name}_build")).df()
        for name in ("demand", "supply")
    )
    sample_pdf = connection.table("drawn").df().sort_values(["demand_id", "supply_id"])

    demand_pdf["is_drawn"] = demand_pdf.demand_id.isin(sample_pdf.demand_id)
    for group_col in ("city_id", "year"):
        counts = demand_pdf.groupby(group_col).is_drawn.agg(["sum", "size"])
        assert (
            (counts["sum"] - counts["size"] / 10).abs()
            <= 1.5 * np.sqrt(counts["size"]) + 2
        ).all()

    joined_pdf = (
        demand_pdf[demand_pdf.is_drawn]
        .merge(supply_pdf, "left", "demand_id")
        .sort_values(["demand_id", "supply_id"])
    )
    for name in training_tables.SAMPLE_MEASURES:
        imputed = joined_pdf[name].fillna(joined_pdf[name].median())
        np.testing.assert_allclose(
            sample_pdf[f"{name}_scaled"],
            (imputed - imputed.min()) / np.ptp(imputed),
            atol=1e-12,
        )
    stored_pdf = Store(spark, output).read_table("ml_sample").toPandas()
    assert stored_pdf.select_dtypes("number").notna().all(axis=None)


def test_star_schema_can_be_reloaded_and_registered_from_ddl_script(spark, output):
    first_load = star_schema.star_schema_load(
        spark, TINY, output, database="reloaded"
    ).toArrow()
    assert_same_rows(
        star_schema.star_schema_load(
            spark, TINY, os.path.relpath(output), database="reloaded"
        ),
        first_load,
    )

    expected_count = spark.table("reloaded.fact_supply").count()
    for database in ("reloaded", "reloaded_loads"):
        spark.sql(f"DROP DATABASE {database} CASCADE")
    script = (
        get_latest_revision(output, "scripts", "star_schema") / "star_schema.sql"
    ).read_text()
    assert script.count(f"LOCATION 'file:{output}/") == 2 + len(star_schema.STAR_TABLES)
    for statement in script.split(";\n")[:-1]:
        spark.sql(statement)
    assert spark.table("reloaded.fact_supply").count() == expected_count
    city_df = spark.table("reloaded.fact_supply").where("city_id = 'C1'")
    assert "PartitionFilters: [isnotnull(city_id" in get_executed_plan(city_df)


def test_fact_and_archive_files_are_sorted_by_lookup_keys(spark, output):
    star_schema.star_schema_load(spark, SMALL, output, database="ordered")
    archives.demand_archive(spark, SMALL, output)

    for part_file in get_latest_revision(output, "tables", "ordered.fact_supply").glob(
        "city_id=*/part-*"
    ):
        sort_keys = [
            (row.date.year, row.ward_id, row.date)
            for row in pd.read_parquet(part_file).itertuples()
        ]
        assert sort_keys == sorted(sort_keys)
    part_files = list(
        get_latest_revision(output, "documents", "demand_archive").glob(
            "city_folder=*/part-*"
        )
    )
    assert len(part_files) >= 50 and sort_keys
    for part_file in part_files:
        documents_pdf = pd.read_json(part_file, lines=True)
        assert documents_pdf.shape[1] == 50 and documents_pdf.city_id.nunique() == 1
        assert documents_pdf.date.is_monotonic_increasing


def test_star_schema_load_does_not_replace_managed_table(spark, output):
    spark.sql("CREATE DATABASE owned")
    spark.range(3).write.saveAsTable("owned.dim_tariff")
    with pytest.raises(ValueError, match="could delete data"):
        star_schema.star_schema_load(spark, TINY, output, database="owned")
    assert spark.table("owned.dim_tariff").count() == 3


def test_supply_archive_has_null_labels_without_predictions(spark):
    archive_df = archives.supply_archive(spark, TINY)
    assert set(collect_column(archive_df, "severity_label")) == {None}
    assert_matches_sql(
        archive_df.select("supply_id"),
        "SELECT DISTINCT supply_id FROM supply_records",
        TINY,
    )


def test_audit_log_is_timestamped_matches_fact_and_is_overwritten_on_rerun(
    spark, messy_input, output
):
    archives.disruption_audit_log(spark, messy_input, output)
    audit_df = archives.disruption_audit_log(spark, messy_input, output)

    fact_sql = f"SELECT * REPLACE (start_date::VARCHAR AS start_date) FROM ({read_job_sql(warehouse, 'fact_disruptions_build')})"
    expected_sql = f"SELECT {', '.join(archives.AUDIT_COLUMNS)}, 1 AS version, true AS immutable FROM ({fact_sql})"
    assert_matches_sql(
        audit_df.where("ingested_at IS NOT NULL").drop("ingested_at"),
        expected_sql,
        messy_input,
    )
    export_pdf = read_export(output, "disruption_audit_log")
    assert tuple(export_pdf.columns) == archives.AUDIT_COLUMNS
    assert (
        read_export(output, "disruption_audit_summary").unresolved[0]
        == (export_pdf.resolved == 0).sum()
        > 0
    )
