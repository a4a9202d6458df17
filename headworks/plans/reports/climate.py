"""Reports on the impact of the monsoon on supply, and of flood years on outages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, month, when, year

from headworks.functions.numeric import flag
from headworks.operators.aggregates import mean_columns, weighted_count, weighted_mean
from headworks.operators.joins import (
    broadcast_if_small,
    with_match_flag,
    join_dimension,
)
from headworks.operators.statistics import correlation_tests, pooled_t_test
from headworks.plans.warehouse.cleaning import (
    WARD_ROWS,
    outage_events,
    repeat_per_ward,
    supply_readings,
)
from headworks.plans.warehouse.dimensions import CITY_MONTH, rainfall_dimension
from headworks.plans.warehouse.facts import outage_fact
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

# Nationwide flood years, and the ``cause`` value that identifies flood outages.
FLOOD_YEARS = (2017, 2020, 2022)
FLOOD_CAUSE = "Monsoon Flooding"

_SERVICE_MEASURES = ("supply_efficiency_pct", "supply_deficit_mld")


def _monthly_means(supply: DataFrame, *measures: str) -> DataFrame:
    by_city_month = supply.groupBy(
        "city_id", year("date").alias("year"), month("date").alias("month")
    )
    return by_city_month.agg(*mean_columns(*measures))


def join_rainfall_and_supply(
    dim_rainfall: DataFrame, supply: DataFrame, cities: DataFrame
) -> DataFrame:
    """Inner join rainfall with monthly supply averages by city-month, and add city attributes."""
    city_months = dim_rainfall.join(
        _monthly_means(supply, *_SERVICE_MEASURES), list(CITY_MONTH)
    ).select(
        "rain_id",
        *CITY_MONTH,
        "rainfall_mm",
        "rainy_days",
        "departure_from_normal_pct",
        "is_drought_year",
        "is_flood_year",
        "rain_3m_sum",
        "rain_6m_sum",
        "rain_lag_1m",
        "is_monsoon_month",
        *_SERVICE_MEASURES,
    )
    return join_dimension(city_months, cities, "city_id", "city_name", "climate_zone")


def in_listed_flood_year() -> Column:
    return year("start_date").isin(*FLOOD_YEARS)


def with_declared_flood_year(outages: DataFrame, rainfall_data: DataFrame) -> DataFrame:
    """Add ``is_flood_year``, indicating whether the outage started in a year that its city declared a flood year."""
    flood_records = rainfall_data.where(col("is_flood_year").cast("boolean"))
    outages_with_year = outages.withColumn("year", year("start_date"))
    return with_match_flag(
        outages_with_year,
        broadcast_if_small(flood_records),
        ["city_id", "year"],
        "is_flood_year",
    )


def flood_impact(outages: DataFrame, is_flood_year: Column) -> DataFrame:
    """Aggregate outages for flood and non-flood years, based on ``FLOOD_YEARS`` or :func:`with_declared_flood_year`."""
    label = when(is_flood_year, "Flood Year").otherwise("Non-Flood Year")
    return outages.groupBy(label.alias("is_flood_year_flag")).agg(
        weighted_mean("duration_hours", WARD_ROWS).alias("avg_duration_hours"),
        weighted_mean("num_wards_affected", WARD_ROWS).alias("avg_wards_affected"),
        weighted_mean("estimated_supply_loss_mld", WARD_ROWS).alias(
            "avg_supply_loss_mld"
        ),
        weighted_count(col("cause").isNotNull(), WARD_ROWS).alias("total_events"),
        weighted_count(col("cause") == FLOOD_CAUSE, WARD_ROWS).alias(
            "monsoon_flooding_events"
        ),
    )


def monsoon_supply_months(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each city's monthly rainfall with its average supply efficiency and deficit."""
    raw = RawTables(spark, input_dir)
    supply = supply_readings(
        raw["supply_records"], "city_id", "date", *_SERVICE_MEASURES
    )
    city_months = join_rainfall_and_supply(
        rainfall_dimension(raw["rainfall_data"]), supply, raw["cities"]
    )
    return Store(spark, output_dir).publish("monsoon_supply_months", city_months)


def monsoon_deficit_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test the correlation between rainfall departure from normal and supply deficit, weighting city-months equally."""
    raw = RawTables(spark, input_dir)
    supply = supply_readings(
        raw["supply_records"], "city_id", "date", "supply_deficit_mld"
    )
    city_months = _monthly_means(supply, "supply_deficit_mld").join(
        raw["rainfall_data"], list(CITY_MONTH)
    )
    correlations = correlation_tests(
        city_months, [("departure_from_normal_pct", "supply_deficit_mld")]
    )
    return correlations.select("n", "r", "p_value")


def flood_disruption_join(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add city-declared and nationwide flood year flags to each ward-level outage.

    The two flags may disagree. The published table has all disruption fact columns; only the main ones are returned.
    """
    raw = RawTables(spark, input_dir)
    flagged_outages = with_declared_flood_year(outage_fact(raw), raw["rainfall_data"])
    flagged_outages = flagged_outages.withColumn(
        "is_flood_year_flag", flag(in_listed_flood_year())
    )
    published = Store(spark, output_dir).publish(
        "flood_disruption_join", flagged_outages
    )
    return published.select(
        "disruption_id",
        "ward_id",
        "city_id",
        "start_date",
        "year",
        "cause",
        "duration_hours",
        "num_wards_affected",
        "estimated_supply_loss_mld",
        "is_flood_year",
        "is_flood_year_flag",
    )


def flood_year_impact(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare outage count, duration, affected wards and supply loss between ``FLOOD_YEARS`` and other years."""
    measures = ("duration_hours", "num_wards_affected", "estimated_supply_loss_mld")
    outages = outage_events(
        RawTables(spark, input_dir)["supply_disruptions"],
        "start_date",
        "cause",
        *measures,
    )
    return Store(spark, output_dir).publish(
        "flood_year_impact", flood_impact(outages, in_listed_flood_year())
    )


def flood_duration_t_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run a pooled t-test comparing ward-level outage duration between ``FLOOD_YEARS`` and other years."""
    outages = outage_events(
        RawTables(spark, input_dir)["supply_disruptions"],
        "start_date",
        "duration_hours",
    )
    return pooled_t_test(
        repeat_per_ward(outages),
        "duration_hours",
        in_listed_flood_year(),
        ("flood", "other"),
    )
