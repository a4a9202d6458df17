"""Tests for reports: hand-computed cases, bias-correction options, exports and the two approximate aggregations."""

import math

import pytest
from pyspark.sql.functions import col

from headworks.plans.reports import (
    capacity,
    climate,
    disruptions,
    equity,
    infrastructure,
    lockdown,
    scorecard,
    supply,
    tariffs,
    water_loss,
)
from headworks.plans.warehouse.cleaning import outage_events
from headworks.sources.raw import RawTables
from tests.support import (
    MEDIUM,
    SMALL,
    TINY,
    build_input,
    collect_column,
    append_raw_rows,
    connect_duckdb,
    create_df,
    make_disruption,
    read_export,
    make_reading,
)


def test_scorecard_matches_hand_computed_values(spark, tmp_path, output):
    measures = {
        "supply_deficit_mld": 1.0,
        "demand_mld": 4.0,
        "nrw_pct": 90.0,
        "hours_of_supply": 12.0,
    }
    input_dir = build_input(
        tmp_path,
        cities=[{"city_id": "C1", "city_name": "One", "actual_lpcd": 200}],
        supply_records=[
            make_reading("S1", **measures),
            make_reading("S1", **measures),
            make_reading("S2", city_id="C0", **measures),
        ],
        supply_disruptions=[
            make_disruption(
                "X1", "W1|W2|W2", cause="Trip", duration_hours=10, resolved=False
            ),
            make_disruption("X2", "W1|W2", cause="Burst"),
            make_disruption("X3", None, duration_hours=4),
        ],
    )
    known_city, unknown_city = (
        scorecard.city_health_scorecard(spark, input_dir, output)
        .orderBy("rank")
        .collect()
    )

    assert known_city.water_health_score == round(
        30 + 0.3 * 75 + 0.2 * 100 * 5 / 60 + 0.2 * 50, 2
    )
    assert (known_city.rag_status, known_city.top_cause) == ("AMBER", "Burst")
    assert (
        known_city.total_events,
        known_city.avg_duration_hrs,
        known_city.unresolved_count,
    ) == (4, 8, 2)
    assert (
        unknown_city.water_health_score,
        unknown_city.rag_status,
        unknown_city.total_events,
    ) == (None, "RED", None)
    assert read_export(output, "city_health_scorecard").city_id.tolist() == ["C1", "C0"]


def test_cause_summary_counts_outage_per_ward_and_event_summary_counts_it_once(
    spark, tmp_path
):
    input_dir = build_input(
        tmp_path,
        supply_disruptions=[
            make_disruption("X1", "W1|W2|W3", cause="Trip", complaint_count=10)
        ]
        * 2,
    )
    assert (
        disruptions.disruption_cause_summary(spark, input_dir)
        .first()
        .sum_complaint_count
        == 30
    )
    assert (
        disruptions.disruption_event_summary(spark, input_dir)
        .first()
        .sum_complaint_count
        == 10
    )


def test_progressive_tariff_requires_non_null_non_decreasing_rates(spark):
    rates_by_city = {
        "rising": [0, 3, 8],
        "level": [5, 5, 6],
        "single": [4],
        "dipping": [5, 4, 6],
        "unknown": [1, None],
    }
    rows = [
        (city, slab, rate)
        for city, rates in rates_by_city.items()
        for slab, rate in enumerate(rates)
    ]
    slabs_df = create_df(
        spark, "city_id string, slab_number int, rate_per_kl_inr double", reversed(rows)
    )
    progressive_df = tariffs.with_tariff_structure(slabs_df).where(
        "tariff_structure = 'Progressive'"
    )
    assert set(collect_column(progressive_df, "city_id")) == {
        "rising",
        "level",
        "single",
    }


@pytest.mark.parametrize(
    ("gaps_break_runs", "expected"), [(False, [1, 2, 3, 0, 1]), (True, [1, 2, 1, 0, 1])]
)
def test_missing_month_resets_consecutive_count_only_when_enabled(
    spark, tmp_path, gaps_break_runs, expected
):
    loss_by_month = {
        "2023-12": 40.0,
        "2024-01": 40.0,
        "2024-03": 40.0,
        "2024-04": None,
        "2024-05": 40.0,
    }
    records = [
        make_reading(month, f"{month}-01", nrw_pct=loss)
        for month, loss in loss_by_month.items()
    ]
    raw = RawTables(
        spark,
        build_input(
            tmp_path, supply_records=records, cities=[{"city_id": "C1", "nrw_pct": 20}]
        ),
    )
    runs_df = water_loss.monthly_loss_runs(
        raw["supply_records"], raw["cities"], gaps_break_runs
    )
    assert collect_column(runs_df.orderBy("year", "month"), "consec") == expected


@pytest.mark.parametrize(("trust_outlook", "people"), [(True, 2200), (False, 1100)])
def test_demand_projection_starts_from_outlook_or_base_year_population(
    spark, tmp_path, trust_outlook, people
):
    population_rows = [
        {
            "city_id": "C1",
            "year": 2024,
            "population": 1000,
            "annual_growth_rate_pct": 10.0,
        },
        {"city_id": "C1", "year": 2030, "population": 2000},
    ]
    raw = RawTables(spark, build_input(tmp_path, population_growth=population_rows))
    first_row = (
        capacity.project_demand(raw["population_growth"], raw["cities"], trust_outlook)
        .orderBy("year")
        .first()
    )
    assert (first_row.year, first_row.population, first_row.actual_lpcd) == (
        2025,
        people,
        135,
    )


def test_poor_is_riskier_increases_risk_score_for_poor_pipes(spark):
    schema = "pipe_age_years int, estimated_leakage_pct double, pipeline_condition_encoded int"
    score_cols = (
        infrastructure.pipe_risk_score(poor_is_riskier)
        for poor_is_riskier in (False, True)
    )
    assert tuple(
        create_df(spark, schema, [(30, 50, 0)]).select(*score_cols).first()
    ) == (0.4, 0.6)


def test_flood_impact_supports_city_declared_flood_years(spark, tmp_path):
    rainfall_rows = [
        {
            "rain_id": f"R{m}",
            "city_id": "C1",
            "year": 2021,
            "month": m,
            "is_flood_year": True,
        }
        for m in (1, 2)
    ]
    outages = [make_disruption("X1", "W1", cause="Trip")]
    raw = RawTables(
        spark,
        build_input(tmp_path, rainfall_data=rainfall_rows, supply_disruptions=outages),
    )
    events_df = outage_events(
        raw["supply_disruptions"], *raw["supply_disruptions"].columns[1:]
    )
    flagged_df = climate.with_declared_flood_year(events_df, raw["rainfall_data"])
    (declared_impact,) = climate.flood_impact(
        flagged_df, col("is_flood_year") == 1
    ).collect()
    (listed_impact,) = climate.flood_impact(
        events_df, climate.in_listed_flood_year()
    ).collect()
    assert (declared_impact.is_flood_year_flag, listed_impact.is_flood_year_flag) == (
        "Flood Year",
        "Non-Flood Year",
    )
    assert declared_impact.total_events == 1


def test_lockdown_comparison_requires_both_periods(spark, tmp_path):
    input_dir = build_input(
        tmp_path, supply_records=[make_reading("S1", "2020-06-30", hours_of_supply=5.0)]
    )
    assert (
        tuple(lockdown.covid_supply_comparison(spark, input_dir).first()) == (None,) * 4
    )
    append_raw_rows(
        tmp_path, "supply_records", [make_reading("S2", "2019-04-01", nrw_pct=70.0)]
    )
    assert tuple(lockdown.covid_supply_comparison(spark, input_dir).first()) == (
        5,
        None,
        None,
        55,
    )


def test_equity_report_handles_missing_demand_table(spark, tmp_path):
    for name, rows in {
        "supply_records": [make_reading("S1", nrw_pct=5.0)],
        "wards": [],
        "cities": [],
    }.items():
        append_raw_rows(tmp_path, name, rows)
    (row,) = equity.slum_equity_wards(spark, str(tmp_path)).collect()
    assert (row.nrw_pct, row.lpcd_used, row.wt_slum_informal) == (5, None, None)


def test_wide_trend_export_is_pivoted_by_year(spark, output):
    trend_pdf = water_loss.nrw_city_trend(spark, SMALL, output).toPandas()
    wide_pdf = (
        read_export(output, "nrw_city_trend_wide")
        .set_index("city_id")
        .drop(columns="city_name")
    )
    expected_pdf = (
        trend_pdf.pivot(index="city_id", columns="year", values="nrw_pct")
        .round(1)
        .rename(columns=str)
    )
    assert wide_pdf.sort_index().equals(expected_pdf)


def test_secondary_exports_are_written(spark, output):
    counts_df = infrastructure.infra_material_condition_counts(spark, TINY, output)
    exports = [
        read_export(output, f"infra_{attribute}_counts")
        for attribute in ("material", "condition")
    ]
    assert sum(map(len, exports)) == counts_df.count()
    gap_df = capacity.source_capacity_gap(spark, TINY, output)
    assert read_export(output, "demand_vs_capacity_chart").shape == (gap_df.count(), 5)


def test_approx_quartiles_are_within_one_percent_rank_error(spark, skewed_input):
    lpcd_relation = connect_duckdb(skewed_input).sql(
        """SELECT scope, ward_type, list(least(lpcd_used, 250) ORDER BY lpcd_used)
        FROM (SELECT DISTINCT *, unnest(['all', 'city:' || city_id]) AS scope FROM daily_demand)
        JOIN wards USING (ward_id) WHERE lpcd_used IS NOT NULL AND ward_type <> '' GROUP BY ALL"""
    )
    values_by_group = {
        (scope, ward_type): values
        for scope, ward_type, values in lpcd_relation.fetchall()
    }
    box_plot_rows = equity.approx_lpcd_box_plot(spark, skewed_input).collect()
    assert sorted(row[:2] for row in box_plot_rows) == sorted(values_by_group)
    for row in box_plot_rows:
        values = values_by_group[row[:2]]
        assert (row.n, row.min_lpcd, row.max_lpcd) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, p in equity.QUARTILES.items():
            min_rank = max(math.floor((p - 0.01) * row.n), 1)
            max_rank = min(math.ceil((p + 0.01) * row.n) + 1, row.n)
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_approx_ward_counts_are_within_five_percent(spark):
    counts_relation = connect_duckdb(MEDIUM).sql(
        """SELECT ['city_year', 'year', '', 'total'][grouping(y, city_id) + 1], coalesce(city_id, '*'), coalesce(y, 0),
            count(DISTINCT ward_id), count(DISTINCT ward_id) FILTER (supply_efficiency_pct < 50),
            count(DISTINCT ward_id) FILTER (is_tanker_supplement)
        FROM (SELECT *, year(date) AS y FROM supply_records) GROUP BY ROLLUP (y, city_id)"""
    )
    exact_counts = {row[:3]: row[3:] for row in counts_relation.fetchall()}
    estimates = supply.approx_wards_affected(spark, MEDIUM).collect()
    assert sorted(row[:3] for row in estimates) == sorted(exact_counts)
    for row in estimates:
        for estimate, count in zip(row[3:], exact_counts[row[:3]]):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)
