"""Non-revenue water (NRW) audit: city trends, wards with chronic losses, and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    lag,
    map_from_entries,
    sort_array,
    struct,
    transform,
)

from headworks.functions.calendar import year_and_month
from headworks.functions.numeric import exceeds, flag, round_columns
from headworks.operators.aggregates import mean_columns
from headworks.operators.joins import join_dimension
from headworks.operators.statistics import correlation_matrix
from headworks.operators.windows import OrderedGroups
from headworks.plans.warehouse.cleaning import supply_readings
from headworks.plans.warehouse.dimensions import CITY_MONTH, latest_pipes_by_ward
from headworks.plans.warehouse.facts import with_loss_benchmark
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

# A ward is chronic if its NRW exceeds the city benchmark by more than EXCESS_LOSS_POINTS percentage points
# for CHRONIC_MONTHS consecutive months.
CHRONIC_MONTHS = 3
EXCESS_LOSS_POINTS = 10


def _city_losses(raw: RawTables) -> DataFrame:
    return supply_readings(raw["supply_records"], "city_id", "date", "nrw_pct")


def _ward_losses(raw: RawTables) -> DataFrame:
    return supply_readings(
        raw["supply_records"], "ward_id", "city_id", "date", "nrw_pct", by_ward=True
    )


def loss_trend(supply: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute mean NRW by city and year, and its difference from the city benchmark."""
    yearly = supply.groupBy("city_id", F.year("date").alias("year")).agg(
        *mean_columns("nrw_pct")
    )
    benchmarked = with_loss_benchmark(yearly, cities, "city_name")
    return benchmarked.select(
        *yearly.columns, "nrw_vs_benchmark", "city_name", "city_nrw_benchmark"
    )


def pivot_loss_by_year(stored_trend: DataFrame) -> DataFrame:
    """Pivot the NRW trend to one row per city and one column per year."""
    return round_columns(
        stored_trend.groupBy("city_id", "city_name").pivot("year").avg("nrw_pct"), 1
    )


def loss_series(stored_trend: DataFrame) -> DataFrame:
    """Return aligned arrays of all trend ``years`` and NRW values per city, with nulls for missing years."""
    years = stored_trend.agg(sort_array(collect_set("year"))).scalar()
    by_year = map_from_entries(collect_list(struct("year", "nrw_pct")))
    by_city = (
        stored_trend.groupBy("city_id", "city_name")
        .agg(by_year.alias("by_year"))
        .withColumn("years", years)
    )
    losses = transform("years", lambda year: col("by_year")[year])
    return by_city.withColumn("nrw_pct_by_year", losses).drop("by_year")


def monthly_loss_runs(
    supply: DataFrame, cities: DataFrame, gaps_break_runs: bool = False
) -> DataFrame:
    """Compute monthly NRW per ward, with the count of consecutive months over the threshold in ``consec``.

    Months without readings are skipped by default. Set ``gaps_break_runs`` to reset the count after a gap.
    """
    monthly = (
        supply.withColumns(year_and_month("date"))
        .groupBy("ward_id", *CITY_MONTH)
        .agg(*mean_columns("nrw_pct"))
    )
    exceeds_threshold = exceeds("nrw_vs_benchmark", EXCESS_LOSS_POINTS)
    flagged = with_loss_benchmark(monthly, cities).withColumn(
        "over_threshold", flag(exceeds_threshold)
    )

    # Readings are already aggregated by month, so even skewed wards do not need splitting across partitions.
    ward_groups = OrderedGroups("ward_id", ["year", "month", "city_id"])
    month_index = col("year") * 12 + col("month")
    prev_month_index = lag(month_index).over(
        Window.partitionBy(ward_groups.key).orderBy(*ward_groups.order)
    )
    flagged = flagged.withColumn("after_gap", month_index - prev_month_index > 1)
    runs = ward_groups.run_length(
        flagged,
        "consec",
        exceeds_threshold,
        col("after_gap") if gaps_break_runs else None,
    )
    return runs.select(
        *monthly.columns,
        "nrw_vs_benchmark",
        "over_threshold",
        col("consec").cast("int"),
    )


def find_chronic_wards(runs: DataFrame) -> DataFrame:
    """Return wards that have ever been chronic, with their longest run of months over the threshold."""
    chronic = runs.where(col("consec") >= CHRONIC_MONTHS)
    return chronic.groupBy("ward_id").agg(F.max("consec").alias("longest_run"))


def city_nrw_heatmap(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish mean NRW by city and month for a heatmap."""
    raw = RawTables(spark, input_dir)
    monthly = (
        _city_losses(raw)
        .withColumns(year_and_month("date"))
        .groupBy(*CITY_MONTH)
        .agg(*mean_columns("nrw_pct"))
    )
    heatmap = join_dimension(monthly, raw["cities"], "city_id", "city_name")
    return Store(spark, output_dir).publish("city_nrw_heatmap", heatmap, decimals=2)


def nrw_city_trend(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each city's yearly NRW against its benchmark, and export a CSV pivoted by year."""
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    trend = store.publish(
        "nrw_city_trend",
        loss_trend(_city_losses(raw), raw["cities"]),
        decimals={"nrw_pct": 2},
    )
    store.write_csv("nrw_city_trend_wide", pivot_loss_by_year(trend))
    return trend


def nrw_city_trend_wide(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per city with its mean NRW for every year in the data.

    The years depend on the data, so they are returned as an array. The CSV export has one column per year.
    """
    return loss_series(nrw_city_trend(spark, input_dir, output_dir))


def nrw_ward_monthly_runs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish monthly NRW per ward, with the count of consecutive months over the excess loss threshold."""
    raw = RawTables(spark, input_dir)
    runs = monthly_loss_runs(_ward_losses(raw), raw["cities"])
    return Store(spark, output_dir).publish(
        "nrw_ward_monthly_runs", runs, database=True
    )


def nrw_chronic_wards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List wards for leak inspection: those over ten points above the benchmark for three consecutive months."""
    raw = RawTables(spark, input_dir)
    chronic = find_chronic_wards(monthly_loss_runs(_ward_losses(raw), raw["cities"]))
    return Store(spark, output_dir).publish("nrw_chronic_wards", chronic)


def nrw_correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correlate recorded NRW with estimated leakage and pipe age to assess the contribution of physical losses."""
    raw = RawTables(spark, input_dir)
    pipe_measures = ("estimated_leakage_pct", "pipe_age_years")
    pipes = latest_pipes_by_ward(raw["infrastructure"]).select(
        "ward_id", *pipe_measures
    )
    losses = supply_readings(
        raw["supply_records"], "ward_id", "city_id", "nrw_pct", ward_details=pipes
    )
    benchmarked = with_loss_benchmark(losses, raw["cities"])
    return correlation_matrix(
        benchmarked, ["nrw_pct", "nrw_vs_benchmark", *pipe_measures]
    )
