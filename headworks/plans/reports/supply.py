"""Supply reports: supply-demand gap, water sources and affected wards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sort_array,
    when,
    xxhash64,
    year,
)

from headworks.functions import water
from headworks.functions.encoding import map_values
from headworks.functions.numeric import flag
from headworks.operators.aggregates import mean_columns, union_all
from headworks.operators.joins import broadcast_if_small
from headworks.plans.reports.scorecard import SERVICE_MEASURES
from headworks.plans.warehouse.cleaning import supply_readings
from headworks.plans.warehouse.facts import with_loss_benchmark
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB per sketch.
_SKETCH_BITS = 14


def supply_demand_gap(supply: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute mean service metrics by city and year.

    ``metering_pct`` actually holds water loss relative to the benchmark; the name is kept for dashboard compatibility.
    """
    yearly = supply.groupBy("city_id", year("date").alias("year")).agg(
        *mean_columns(*SERVICE_MEASURES)
    )
    location_cols = ("city_name", "state", "zone", "climate_zone")
    return with_loss_benchmark(yearly, cities, *location_cols).select(
        "city_id",
        "year",
        "actual_supply_mld",
        "demand_mld",
        "supply_deficit_mld",
        col("hours_of_supply").alias("avg_hours_supply_per_day"),
        "nrw_pct",
        col("nrw_vs_benchmark").alias("metering_pct"),
        "supply_efficiency_pct",
        *location_cols,
        flag(water.has_deficit()).alias("supply_deficit_flag"),
    )


def city_supply_demand_gap(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare mean supply with mean demand by city and year, and flag years with a deficit."""
    raw = RawTables(spark, input_dir)
    supply = supply_readings(
        raw["supply_records"], "city_id", "date", *SERVICE_MEASURES
    )
    gap = supply_demand_gap(supply, raw["cities"])
    return Store(spark, output_dir).publish("city_supply_demand_gap", gap, decimals=2)


def city_source_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each city's registered, active and used water sources, and count readings that match no active source.

    Unmatched readings indicate a stale source registry or water drawn from an inactive source.
    """
    raw = RawTables(spark, input_dir)
    with_source = raw["supply_records"].where("source_id IS NOT NULL")
    registered = raw["water_sources"].select("city_id", "source_id", "is_active")
    active = registered.where("is_active")
    # Duplicates only affect the count, so only unmatched readings are shuffled for deduplication.
    unmatched = with_source.join(
        broadcast_if_small(active), ["city_id", "source_id"], "left_anti"
    )
    source_dfs = {
        "source_ids": registered,
        "active_source_ids": active,
        "used_source_ids": with_source.select("city_id", "source_id").distinct(),
    }
    combined = union_all(
        [
            raw["cities"].select("city_id", lit(True).alias("is_city")),
            supply_readings(unmatched, "city_id"),
            *(
                sources.select("city_id", col("source_id").alias(name))
                for name, sources in source_dfs.items()
            ),
        ]
    )
    by_city = combined.groupBy("city_id").agg(
        *(sort_array(collect_list(name)).alias(name) for name in source_dfs),
        count("supply_id").alias("records_off_active"),
        bool_or("is_city").alias("is_city"),
    )
    return by_city.where("is_city").drop("is_city")


def approx_wards_affected(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct wards with readings, anomalies or tanker supply by city and year, by year, and overall.

    A single scan builds HyperLogLog sketches per city and year, which the rollup merges. Only sketches are
    shuffled, and duplicate rows do not affect them. Rolled-up rows use ``*`` for city and 0 for year.
    """
    conditions = {
        "wards_reporting": lit(True),
        "wards_with_anomaly": water.is_anomaly(),
        "wards_with_tanker": col("is_tanker_supplement"),
    }
    ward_hash = xxhash64("ward_id")
    records = RawTables(spark, input_dir)["supply_records"]
    sketches = records.groupBy(year("date").alias("year"), "city_id").agg(
        *(
            hll_sketch_agg(when(cond, ward_hash), _SKETCH_BITS).alias(name)
            for name, cond in conditions.items()
        )
    )
    estimates = sketches.rollup("year", "city_id").agg(
        map_values(grouping_id(), {0: "city_year", 1: "year", 3: "total"}).alias(
            "grouping_level"
        ),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in conditions),
    )
    return estimates.select("grouping_level", "city_id", "year", *conditions).fillna(
        {"city_id": "*", "year": 0}
    )
