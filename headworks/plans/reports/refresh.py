"""Refresh the main dashboard and analysis tables in a single run from shared fact tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from headworks.operators.aggregates import union_all
from headworks.plans.reports.climate import join_rainfall_and_supply
from headworks.plans.reports.complaints import month_heatmap
from headworks.plans.reports.disruptions import CAUSE_SUMMARY_DECIMALS, cause_summary
from headworks.plans.reports.equity import ward_equity
from headworks.plans.reports.infrastructure import health_map
from headworks.plans.reports.scorecard import health_scorecard
from headworks.plans.reports.supply import supply_demand_gap
from headworks.plans.reports.tariffs import tariff_table
from headworks.plans.reports.water_loss import monthly_loss_runs
from headworks.plans.warehouse import dimensions
from headworks.plans.warehouse.cleaning import WARD_ROWS, demand_estimates
from headworks.plans.warehouse.preprocess import prepare_tables
from headworks.session import run_concurrently
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

INPUT_TABLES = (
    "supply_records",
    "supply_disruptions",
    "daily_demand",
    "cities",
    "wards",
    "infrastructure",
    "rainfall_data",
    "water_tariff",
)

# Per-report publish options, such as rounding and sort order for exports.
_OUTPUT_OPTIONS = {
    "city_supply_demand_gap": {"decimals": 2},
    "city_health_scorecard": {"order_by": ["rank"], "database": True},
    "nrw_ward_monthly_runs": {"database": True},
    "disruption_cause_summary": {"decimals": CAUSE_SUMMARY_DECIMALS},
    "complaint_month_heatmap": {"order_by": ["peak_rank"]},
}


def _build_reports(
    raw: RawTables, facts: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    supply = facts["fact_supply"]
    cities = raw["cities"]
    outages = facts["fact_disruptions"].withColumn(WARD_ROWS, lit(1).cast("bigint"))
    # Skip building the wide demand fact table: only one report uses demand, and it needs a single measure.
    water_use = demand_estimates(
        raw["daily_demand"], "ward_id", "lpcd_used", by_ward=True
    )
    wards = dimensions.ward_dimension(raw["wards"])
    pipes = dimensions.infrastructure_dimension(raw["infrastructure"])
    rainfall = dimensions.rainfall_dimension(raw["rainfall_data"])
    return {
        "city_supply_demand_gap": supply_demand_gap(supply, cities),
        "nrw_ward_monthly_runs": monthly_loss_runs(supply, cities),
        "slum_equity_wards": ward_equity(supply, water_use, wards, cities),
        "city_health_scorecard": health_scorecard(supply, outages, cities),
        "monsoon_supply_months": join_rainfall_and_supply(rainfall, supply, cities),
        "infra_health_map": health_map(pipes, wards, cities),
        "tariff_equity": tariff_table(raw["water_tariff"], cities, supply),
        "disruption_cause_summary": cause_summary(outages),
        "complaint_month_heatmap": month_heatmap(outages),
    }


def reports_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the fact tables once, publish the nine main reports and return their row counts.

    All inputs are checked before anything is written. Fact tables from a previous run are reused if the input
    files are unchanged. An interrupted run resumes where it stopped.
    """
    raw = RawTables(spark, input_dir)
    raw.require(*INPUT_TABLES)
    with Store(spark, output_dir).resumable_run(
        "reports", raw.fingerprint(*INPUT_TABLES)
    ) as run:
        reports = _build_reports(
            raw, prepare_tables(raw, run, "fact_supply", "fact_disruptions")
        )
        published = run_concurrently(
            spark,
            *(
                partial(run.publish, name, df, **_OUTPUT_OPTIONS.get(name, {}))
                for name, df in reports.items()
            ),
        )
    return union_all(
        report.select(lit(name).alias("report_name"), count("*").alias("row_count"))
        for name, report in zip(reports, published)
    )
