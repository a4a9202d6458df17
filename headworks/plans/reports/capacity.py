"""Population and water demand projections to 2030, compared with current source capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from headworks.functions.numeric import exceeds, round_half_even, round_to_bigint
from headworks.operators.aggregates import last_non_null, sum_or_zero
from headworks.operators.joins import join_dimension
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

BASE_YEAR = 2024
HORIZON_YEAR = 2030

# Default litres per capita per day for cities with no ``actual_lpcd``.
PLANNING_LPCD = 135

_CITY_COLUMNS = ("actual_lpcd", "city_name", "state")


def project_demand(
    population: DataFrame, cities: DataFrame, include_future_years: bool = True
) -> DataFrame:
    """Project yearly population and demand to the horizon from each city's last non-null population and growth rate.

    Growth is compounded from the base year, even if the latest values are the city's own projection for a later
    year. This tends to overestimate; ``include_future_years=False`` only uses input rows up to the base year.
    """
    input_df = (
        population
        if include_future_years
        else population.where(col("year") <= BASE_YEAR)
    )
    baseline = input_df.groupBy("city_id").agg(
        *(
            last_non_null(col_name, "year").alias(col_name)
            for col_name in ("population", "annual_growth_rate_pct")
        )
    )
    city_years = (
        join_dimension(baseline, cities, "city_id", *_CITY_COLUMNS)
        .fillna({"actual_lpcd": PLANNING_LPCD})
        .withColumn("year", explode(sequence(lit(BASE_YEAR + 1), lit(HORIZON_YEAR))))
    )
    projected_population = col("population") * F.pow(
        1 + col("annual_growth_rate_pct") / 100, col("year") - BASE_YEAR
    )
    return city_years.select(
        "city_id",
        "year",
        lit("projection").alias("origin"),
        round_to_bigint(projected_population).alias("population"),
        "annual_growth_rate_pct",
        round_half_even(projected_population * col("actual_lpcd") / 1_000_000, 2).alias(
            "est_daily_water_demand_mld"
        ),
        lit(True).alias("projected"),
        *_CITY_COLUMNS,
    )


def capacity_gap(projection: DataFrame, water_sources: DataFrame) -> DataFrame:
    """Compare projected demand with active installed capacity. Capacity is null for cities with no active source."""
    active_sources = water_sources.where(col("is_active").cast("boolean"))
    capacity = active_sources.groupBy("city_id").agg(
        sum_or_zero("installed_capacity_mld").alias("total_active_capacity_mld")
    )
    demand = projection.select(
        "city_id", "city_name", "year", "est_daily_water_demand_mld"
    )
    deficit = col("est_daily_water_demand_mld") - col("total_active_capacity_mld")
    return join_dimension(
        demand, capacity, "city_id", "total_active_capacity_mld"
    ).withColumns(
        {"capacity_deficit_mld": deficit, "exceeds_capacity": exceeds(deficit, 0)}
    )


def population_demand_projection(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project each city's population and water demand for 2025 to 2030, and union them with its recorded values."""
    raw = RawTables(spark, input_dir)
    population = raw["population_growth"]
    cities = raw["cities"]
    projection = project_demand(population, cities)
    recorded = join_dimension(population, cities, "city_id", *_CITY_COLUMNS).withColumn(
        "origin", lit("recorded")
    )
    combined = recorded.select(*projection.columns).union(projection)
    return Store(spark, output_dir).publish("population_demand_projection", combined)


def source_capacity_gap(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag the years to 2030 in which a city's projected demand exceeds the capacity of its active sources."""
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    projection = project_demand(raw["population_growth"], raw["cities"])
    gap = store.publish(
        "source_capacity_gap", capacity_gap(projection, raw["water_sources"])
    )
    store.write_csv(
        "demand_vs_capacity_chart", gap.drop("capacity_deficit_mld", "exceeds_capacity")
    )
    return gap
