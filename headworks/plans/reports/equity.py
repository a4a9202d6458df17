"""Water equity reports comparing slum and residential wards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, percentile_approx, when

from headworks.functions.calendar import week_start
from headworks.functions.numeric import exceeds
from headworks.functions.water import EQUITY_GAP_LPCD, RESIDENTIAL, SLUM
from headworks.operators.aggregates import mean_columns, with_scopes
from headworks.operators.joins import broadcast_if_small, join_dimension
from headworks.plans.warehouse.cleaning import demand_estimates, supply_readings
from headworks.plans.warehouse.dimensions import filter_wards_by_type, ward_dimension
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

QUARTILES = {"q1_lpcd": 0.25, "median_lpcd": 0.5, "q3_lpcd": 0.75}

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUARTILE_ACCURACY = 1000


def _slum_vs_residential_aggregates(measure: str, suffix: str) -> list[Column]:
    slum, residential = (
        when(col("ward_type") == ward_type, col(measure))
        for ward_type in (SLUM, RESIDENTIAL)
    )
    return [
        count(slum).alias("n_slum"),
        count(residential).alias("n_residential"),
        avg(slum).alias(f"slum_{suffix}"),
        avg(residential).alias(f"residential_{suffix}"),
        (avg(residential) - avg(slum)).alias("gap"),
    ]


def _water_use(daily_demand: DataFrame, wards: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated, non-null water usage records for ``wards``, joined with their ward type."""
    non_null_demand = daily_demand.where("lpcd_used IS NOT NULL")
    usage = demand_estimates(
        non_null_demand, "ward_id", "lpcd_used", *columns, ward_details=wards
    )
    return usage.where("ward_type IS NOT NULL")


def ward_equity(
    supply: DataFrame, demand: DataFrame, dim_wards: DataFrame, cities: DataFrame
) -> DataFrame:
    """Average service metrics by ward and reported city, then join connection coverage and mean water usage."""
    service_metrics = supply.groupBy("ward_id", "city_id").agg(
        *mean_columns("supply_efficiency_pct", "hours_of_supply", "nrw_pct")
    )
    connection_cols = ("piped_connection_coverage_pct", "metered_connections_pct")
    encoded_cols = ("has_slum_pocket", "ward_type_encoded", "wt_slum_informal")
    enriched = join_dimension(
        service_metrics,
        dim_wards,
        "ward_id",
        "ward_type",
        *connection_cols,
        *encoded_cols,
    )
    enriched = join_dimension(enriched, cities, "city_id", "city_name", "zone", "state")
    return join_dimension(
        enriched,
        demand.groupBy("ward_id").agg(*mean_columns("lpcd_used")),
        "ward_id",
        "lpcd_used",
    )


def slum_equity_wards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish service, connection and water usage metrics per ward. Usage is null if demand data is missing."""
    raw = RawTables(spark, input_dir)
    measures = ("supply_efficiency_pct", "hours_of_supply", "nrw_pct")
    supply = supply_readings(
        raw["supply_records"], "ward_id", "city_id", *measures, by_ward=True
    )
    demand = demand_estimates(
        raw.optional("daily_demand"), "ward_id", "lpcd_used", by_ward=True
    )
    equity = ward_equity(supply, demand, ward_dimension(raw["wards"]), raw["cities"])
    return Store(spark, output_dir).publish("slum_equity_wards", equity)


def slum_equity_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the supply efficiency of slum and residential wards, overall and in each geographic zone.

    Wards are weighted equally, regardless of how many readings they have.
    """
    raw = RawTables(spark, input_dir)
    non_null_supply = raw["supply_records"].where("supply_efficiency_pct IS NOT NULL")
    readings = supply_readings(
        non_null_supply, "ward_id", "city_id", "supply_efficiency_pct", by_ward=True
    )
    ward_means = readings.groupBy("ward_id", "city_id").agg(
        *mean_columns("supply_efficiency_pct")
    )
    with_ward_type = ward_means.join(
        filter_wards_by_type(raw["wards"], SLUM, RESIDENTIAL), "ward_id"
    )
    with_zone = join_dimension(
        with_ward_type, broadcast_if_small(raw["cities"]), "city_id", "zone"
    )
    by_scope = with_scopes(with_zone, "zone", "zone", even_if_empty=True).groupBy(
        "scope"
    )
    return by_scope.agg(
        *_slum_vs_residential_aggregates("supply_efficiency_pct", "efficiency_pct")
    )


def lpcd_equity_gap_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the weekly per capita usage gap between residential and slum wards, flagging gaps over 80 litres."""
    raw = RawTables(spark, input_dir)
    usage = _water_use(
        raw["daily_demand"],
        filter_wards_by_type(raw["wards"], SLUM, RESIDENTIAL),
        "date",
    )
    weekly = usage.groupBy(week_start("date").alias("week_start")).agg(
        *_slum_vs_residential_aggregates("lpcd_used", "lpcd")
    )
    return weekly.where("gap IS NOT NULL").withColumn(
        "is_alert", exceeds("gap", EQUITY_GAP_LPCD)
    )


def approx_lpcd_box_plot(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute box plot statistics for litres per capita per day (LPCD) by ward type, overall and per city.

    Count, min and max are exact. Quartiles are approximated with mergeable sketches to avoid a full sort per group.
    """
    raw = RawTables(spark, input_dir)
    usage = _water_use(
        raw["daily_demand"], filter_wards_by_type(raw["wards"]), "city_id"
    )
    quartiles = percentile_approx(
        "lpcd_used", list(QUARTILES.values()), _QUARTILE_ACCURACY
    )
    groups = with_scopes(usage, "city", "city_id").groupBy("scope", "ward_type")
    return groups.agg(
        count("*").alias("n"),
        F.min("lpcd_used").alias("min_lpcd"),
        *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        F.max("lpcd_used").alias("max_lpcd"),
    )
