"""Tariff equity reports: household affordability and progressive pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, coalesce, col, lit, when

from headworks.functions.numeric import flag, round_half_even
from headworks.operators.joins import join_dimension
from headworks.plans.warehouse.cleaning import supply_readings
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

HOUSEHOLD_MONTHLY_INCOME_INR = 15_000

# A first slab is inequitable if it exceeds this rate while litres per capita per day (LPCD) is below LOW_LPCD.
HIGH_RATE_PER_KL_INR = 2
LOW_LPCD = 100


def with_tariff_structure(tariffs: DataFrame) -> DataFrame:
    """Label a city's tariff Progressive if its slab rates are all non-null and non-decreasing, else Regressive."""
    city_window = Window.partitionBy("city_id")
    rate = col("rate_per_kl_inr")
    running_max = F.max(rate).over(city_window.orderBy("slab_number", rate))
    flagged = tariffs.withColumn("_holds", coalesce(rate >= running_max, lit(False)))
    structure = when(bool_and("_holds").over(city_window), "Progressive").otherwise(
        "Regressive"
    )
    return flagged.withColumn("tariff_structure", structure).drop("_holds")


def tariff_table(tariffs: DataFrame, cities: DataFrame, supply: DataFrame) -> DataFrame:
    """Enrich each slab with city attributes, mean water loss, affordability burden and tariff structure."""
    city_cols = (
        "city_name",
        "state",
        "actual_lpcd",
        "population_density_per_km2",
        "zone",
        "climate_zone",
    )
    losses = supply.groupBy("city_id").agg(avg("nrw_pct").alias("avg_nrw_pct"))
    enriched = join_dimension(
        join_dimension(tariffs, cities, "city_id", *city_cols),
        losses,
        "city_id",
        "avg_nrw_pct",
    )
    burden_pct = round_half_even(
        col("fixed_monthly_charge_inr") / HOUSEHOLD_MONTHLY_INCOME_INR * 100, 2
    )
    return with_tariff_structure(
        enriched.withColumn("affordability_burden_pct", burden_pct)
    )


def _tariff_table_from_raw(raw: RawTables) -> DataFrame:
    supply = supply_readings(raw["supply_records"], "city_id", "nrw_pct")
    return tariff_table(raw["water_tariff"], raw["cities"], supply)


def tariff_equity(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each tariff slab with its household affordability burden and its city's tariff structure."""
    return Store(spark, output_dir).publish(
        "tariff_equity", _tariff_table_from_raw(RawTables(spark, input_dir))
    )


def tariff_first_slab_flags(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag cities whose first slab has a zero rate, or a high rate despite low LPCD."""
    rate = col("rate_per_kl_inr")
    first_slabs = _tariff_table_from_raw(RawTables(spark, input_dir)).where(
        col("slab_number") == 1
    )
    flagged = first_slabs.select(
        "tariff_id",
        "city_id",
        "city_name",
        "actual_lpcd",
        rate,
        "fixed_monthly_charge_inr",
        "affordability_burden_pct",
        "avg_nrw_pct",
        flag(rate == 0).alias("is_zero_rate"),
        flag((col("actual_lpcd") < LOW_LPCD) & (rate > HIGH_RATE_PER_KL_INR)).alias(
            "equity_flag"
        ),
        "tariff_structure",
    )
    return Store(spark, output_dir).publish("tariff_first_slab_flags", flagged)
