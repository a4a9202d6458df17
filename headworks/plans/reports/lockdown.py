"""Impact of the 2020 lockdown on demand and service, compared with the same months in other years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, lit, when

from headworks.functions.encoding import map_values
from headworks.functions.numeric import pct_change
from headworks.operators.joins import join_dimension
from headworks.plans.warehouse.cleaning import demand_estimates, supply_readings
from headworks.plans.warehouse.dimensions import filter_wards_by_type
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

BEFORE, DURING, AFTER = 2019, 2020, 2021
FIRST_MONTH, LAST_MONTH = 4, 6

# Report labels for each period and for the lockdown vs. baseline comparison.
PERIOD_NAMES = {
    BEFORE: "Pre Apr-Jun 2019",
    DURING: "COVID Apr-Jun 2020",
    AFTER: "Post Apr-Jun 2021",
}
COMPARISON_NAME = "COVID Apr-Jun 2020 vs 2019 baseline"


def period_demand(daily_demand: DataFrame, wards: DataFrame, *years: int) -> DataFrame:
    """Compute mean demand by city and ward type for the comparison period in each of ``years``.

    The lockdown period is defined by the utilities' ``covid_adjustment`` flag, which extends beyond April to June.
    """
    year = col("year")
    is_lockdown = (year == DURING) & col("covid_adjustment").cast("boolean")
    is_reference_period = (year != DURING) & col("month").between(
        FIRST_MONTH, LAST_MONTH
    )
    filtered = daily_demand.where(
        year.isin(*years) & (is_lockdown | is_reference_period)
    )
    columns = ("ward_id", "city_id", "year", "estimated_demand_mld")
    demand = demand_estimates(
        filtered, *columns, ward_details=filter_wards_by_type(wards)
    ).where("ward_type IS NOT NULL")
    return demand.groupBy("city_id", "ward_type", "year").agg(
        avg("estimated_demand_mld").alias("avg_demand")
    )


def demand_impact(
    daily_demand: DataFrame, wards: DataFrame, cities: DataFrame
) -> DataFrame:
    """Compute the percentage change in demand for each city and ward type with data in both periods."""

    def demand_for_year(year: int) -> Column:
        return F.max(when(col("year") == year, col("avg_demand")))

    comparison = (
        period_demand(daily_demand, wards, BEFORE, DURING)
        .groupBy("city_id", "ward_type")
        .agg(
            demand_for_year(DURING).alias("avg_demand_covid"),
            demand_for_year(BEFORE).alias("avg_demand_pre"),
            pct_change(demand_for_year(DURING), demand_for_year(BEFORE)).alias(
                "demand_pct_change"
            ),
            count("*").alias("periods"),
        )
        .where("periods = 2")
        .drop("periods")
        .withColumn(
            "ward_type_avg_change",
            avg("demand_pct_change").over(Window.partitionBy("ward_type")),
        )
        .withColumn("period", lit(COMPARISON_NAME))
    )
    return join_dimension(comparison, cities, "city_id", "city_name", "state")


def covid_demand_impact(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the change in demand from the 2019 baseline to the lockdown, by city and ward type."""
    raw = RawTables(spark, input_dir)
    impact = demand_impact(raw["daily_demand"], raw["wards"], raw["cities"])
    decimals = {"demand_pct_change": 2, "ward_type_avg_change": 2}
    return Store(spark, output_dir).publish(
        "covid_demand_impact", impact, decimals=decimals, database=True
    )


def covid_period_demand(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish mean demand before, during and after the lockdown by city and ward type, in long format."""
    raw = RawTables(spark, input_dir)
    demand_by_period = period_demand(
        raw["daily_demand"], raw["wards"], BEFORE, DURING, AFTER
    ).select(
        "city_id",
        "ward_type",
        map_values("year", PERIOD_NAMES).alias("period"),
        "avg_demand",
    )
    return Store(spark, output_dir).publish("covid_period_demand", demand_by_period)


def covid_supply_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare hours of supply and water loss in April to June 2020 with the same months of 2019.

    Returns one row, which is all null unless both periods have readings.
    """
    is_lockdown, is_baseline = (
        col("date").between(f"{year}-04-01", f"{year}-06-30")
        for year in (DURING, BEFORE)
    )
    records = RawTables(spark, input_dir)["supply_records"].where(
        is_lockdown | is_baseline
    )
    has_both_periods = bool_or(is_lockdown) & bool_or(is_baseline)

    def period_mean(measure: str, in_period: Column) -> Column:
        return when(has_both_periods, avg(when(in_period, col(measure))))

    return supply_readings(records, "date", "hours_of_supply", "nrw_pct").agg(
        period_mean("hours_of_supply", is_lockdown).alias("avg_hours_covid"),
        period_mean("hours_of_supply", is_baseline).alias("avg_hours_pre"),
        period_mean("nrw_pct", is_lockdown).alias("avg_nrw_covid"),
        period_mean("nrw_pct", is_baseline).alias("avg_nrw_pre"),
    )
