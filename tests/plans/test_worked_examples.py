"""Test jobs against hand-computed results to catch mistakes shared by a job and its reference SQL."""

from datetime import date

import pytest

from headworks.jobs import JOBS
from headworks.plans.warehouse.archives import SEVERITY_PREDICTIONS
from headworks.sources.store import OUTPUT_SETTING, Store
from tests.support import build_input, create_df, make_reading

CITIES = [
    {"city_id": "C1", "city_name": "One", "zone": "North", "nrw_pct": 30},
    {"city_id": "C2", "city_name": "Two"},
]
WARDS = [
    {
        "ward_id": "W1",
        "ward_type": "Slum/Informal",
        "has_slum_pocket": True,
        "population_2019": 100,
    },
    {"ward_id": "W2", "ward_type": "Residential"},
    {"ward_id": "W3", "ward_type": "Residential"},
    {"ward_id": "W4", "ward_type": "residential"},
]


def make_estimate(
    demand_id: str,
    day: str,
    mld: float | None,
    ward_id: str = "W1",
    city_id: str = "C1",
    **values,
) -> dict:
    parsed_date = date.fromisoformat(day)
    base_fields = {
        "ward_id": ward_id,
        "city_id": city_id,
        "date": parsed_date,
        "year": parsed_date.year,
        "month": parsed_date.month,
    }
    return {
        "demand_id": demand_id,
        "estimated_demand_mld": mld,
        **base_fields,
        **values,
    }


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(
        job: str, columns: str, expected: list[tuple], **tables
    ) -> None:
        input_dir = build_input(tmp_path, cities=CITIES, wards=WARDS, **tables)
        actual = (
            JOBS[job](spark, input_dir)
            .select(columns.split())
            .orderBy(columns.split())
            .collect()
        )
        actual_approx = [
            tuple(
                pytest.approx(x, rel=1e-5) if isinstance(x, float) else x for x in row
            )
            for row in actual
        ]
        assert actual_approx == expected

    return assert_job_output


def test_supply_fact_derived_columns(check):
    measures = (
        "actual_supply_mld",
        "supply_deficit_mld",
        "supply_efficiency_pct",
        "nrw_pct",
    )
    weeks = [
        (2, 0, 50, 70),
        (None, 0.49, 49.9, None),
        (4, 0.5, None, 20),
        (6, 2, 80, 30),
        (8, None, 10, 55),
    ]
    rows = [
        make_reading(f"S{day}", f"2024-01-0{day}", **dict(zip(measures, week)))
        for day, week in enumerate(weeks, 1)
    ]
    check(
        "fact_supply_build",
        "supply_id has_deficit is_anomaly deficit_severity_label supply_lag_1w supply_roll_4w_avg nrw_vs_benchmark",
        [
            ("S1", 0, 0, "No Deficit", 2, 2, 25),
            ("S2", 1, 1, "Low", 2, 2, None),
            ("S3", 1, 0, "Medium", 4, 3, -10),
            ("S4", 1, 0, "High", 4, 4, 0),
            ("S5", 0, 1, None, 6, 6, 25),
        ],
        supply_records=[*reversed(rows), rows[2]],
    )


def test_rainfall_windows_use_rows_not_calendar_months(check):
    rainfall_by_month = {9: 8, 1: None, 2: 1, 5: 2, 6: 4}
    check(
        "dim_rainfall_build",
        "month rain_3m_sum rain_6m_sum rain_lag_1m is_monsoon_month",
        [
            (1, None, None, 0, 0),
            (2, 1, 1, 0, 0),
            (5, 3, 3, 1, 0),
            (6, 7, 7, 2, 1),
            (9, 14, 15, 4, 1),
        ],
        rainfall_data=[
            {"city_id": "C1", "year": 2020, "month": m, "rainfall_mm": mm}
            for m, mm in rainfall_by_month.items()
        ],
    )


def test_full_training_table_imputes_and_scales_features(check):
    check(
        "training_table_full",
        """demand_id supply_id n_filled estimated_demand_mld_scaled nrw_pct_scaled ward_population_scaled
        lpcd_used_scaled""",
        [
            ("D1", "S1", 8, 0, 0, 0, None),
            ("D1", "S2", 8, 0, 1, 0, None),
            ("D2", None, 9, 1, 0.5, 0, None),
            ("D3", None, 11, 0, 0.5, 0, None),
        ],
        daily_demand=[
            make_estimate(f"D{n}", "2024-01-01", *row)
            for n, row in enumerate([(1,), (5,), (None, "W9")], 1)
        ],
        supply_records=[
            make_reading("S1", demand_id="D1", nrw_pct=15),
            make_reading("S2", demand_id="D1", nrw_pct=95),
        ],
    )


def test_covid_demand_percent_change(check):
    check(
        "covid_demand_impact",
        "city_id avg_demand_covid avg_demand_pre demand_pct_change ward_type_avg_change",
        [("C1", 6, 4, 50, 15), ("C2", 8, 10, -20, 15)],
        daily_demand=[
            make_estimate("D1", "2019-04-01", 3),
            *[make_estimate("D2", "2019-06-30", 5)] * 2,
            make_estimate("D3", "2019-07-01", 99),
            make_estimate("D4", "2020-03-25", 6, covid_adjustment=True),
            make_estimate("D5", "2020-05-01", 99, covid_adjustment=False),
            make_estimate("D6", "2019-05-01", 10, city_id="C2"),
            make_estimate("D7", "2020-05-01", 8, city_id="C2", covid_adjustment=True),
            make_estimate("D8", "2020-05-01", 1, "W2", covid_adjustment=True),
        ],
    )


def test_city_source_lists(check):
    used_source_ids = ["b", "a", "a", "B", None]
    check(
        "city_source_lists",
        "city_id source_ids active_source_ids used_source_ids records_off_active",
        [("C1", ["a", "b", "c"], ["b"], ["B", "a", "b"], 3), ("C2", [], [], [], 0)],
        water_sources=[
            {"source_id": s, "city_id": "C1", "is_active": active}
            for s, active in zip("cba", (None, True, False))
        ],
        supply_records=[
            make_reading(f"S{i}", source_id=source)
            for i, source in enumerate(used_source_ids)
        ]
        * 2,
    )


def test_equity_gap_weights_wards_equally(check):
    efficiencies = [
        ("W1", "C1", 40),
        ("W2", "C1", 50),
        ("W2", "C1", 70),
        ("W3", "C2", 90),
        ("W4", "C1", 0),
    ]
    check(
        "slum_equity_gap",
        "scope n_slum n_residential slum_efficiency_pct residential_efficiency_pct gap",
        [("all", 1, 2, 40, 75, 35), ("zone:North", 1, 1, 40, 60, 20)],
        supply_records=[
            make_reading(f"S{x}", ward_id=w, city_id=c, supply_efficiency_pct=x)
            for w, c, x in efficiencies
        ],
    )


def test_nrw_streak_ignores_missing_months_and_resets_at_threshold(check):
    monthly_nrw_by_ward = {
        "W1": {1: [41], 2: [99], 5: [41], 6: [41]},
        "W2": {1: [41], 2: [41], 3: [99, 25], 4: [41]},
    }
    check(
        "nrw_chronic_wards",
        "ward_id longest_run",
        [("W1", 4)],
        supply_records=[
            make_reading(
                f"{ward}-{month}-{nrw_pct}", f"2024-0{month}-01", ward, nrw_pct=nrw_pct
            )
            for ward, months in monthly_nrw_by_ward.items()
            for month, values in months.items()
            for nrw_pct in values
        ],
    )


def test_naive_forecast_error_metrics(check):
    weekly_demand = {
        "2023-12-28": 3,
        "2024-01-04": 4,
        "2024-01-11": 2,
        "2024-01-18": 0,
        "2024-01-25": None,
        "2024-02-01": 7,
    }
    check(
        "naive_forecast_metrics",
        "year n mape_pct rmse r2 criterion_met",
        [(2024, 3, (25 + 100) / 2, 3**0.5, 1 - 9 / 8, False)],
        daily_demand=[
            make_estimate(day, day, mld) for day, mld in weekly_demand.items()
        ],
    )


def test_supply_archive_uses_latest_severity_label_per_ward(
    spark, configure, output, check
):
    schema = "supply_id string, ward_id string, date date, severity_label string, severity_probability double"
    labels = [("S3", 1, "High", 0.9), ("S1", 2, "Medium", 0.8), ("S2", 2, "None", 0.7)]
    predictions_df = create_df(
        spark,
        schema,
        [
            (supply_id, "W1", date(2024, 1, day), *label)
            for supply_id, day, *label in labels
        ],
    )
    Store(spark, output).write_table(SEVERITY_PREDICTIONS, predictions_df)
    configure(OUTPUT_SETTING, output)
    check(
        "supply_archive",
        "supply_id severity_label severity_probability",
        [("S1", "None", 0.7), ("S4", "None", 0.7), ("S5", None, None)],
        supply_records=[
            make_reading("S1"),
            make_reading("S1"),
            make_reading("S4", "2024-02-01"),
            make_reading("S5", ward_id="W2"),
        ],
    )
