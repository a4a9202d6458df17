"""Reports on outage complaints: ward hotspots, monthly peaks and complaint drivers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when

from headworks.functions.calendar import year_and_month
from headworks.operators.aggregates import sum_or_zero, weighted_total
from headworks.operators.statistics import correlation_tests
from headworks.operators.windows import with_global_row_number
from headworks.plans.warehouse.cleaning import WARD_ROWS, outage_events, repeat_per_ward
from headworks.plans.warehouse.facts import outage_fact
from headworks.session import materialize
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

TOP_HOTSPOTS = 5


def rank_ward_hotspots(fact_disruptions: DataFrame) -> DataFrame:
    """Rank affected wards by total complaints, attributing an outage's full complaint count to each of its wards."""
    ward_outages = fact_disruptions.where("ward_id IS NOT NULL")
    totals = materialize(
        ward_outages.groupBy("ward_id").agg(
            sum_or_zero("complaint_count").alias("total_complaints")
        )
    )
    ranked = with_global_row_number(
        totals, "hotspot_rank", [-col("total_complaints"), "ward_id"]
    )
    return ranked.withColumn("is_top5", col("hotspot_rank") <= TOP_HOTSPOTS)


def month_heatmap(outages: DataFrame) -> DataFrame:
    """Rank calendar months by total complaints. There are few enough months for a single-partition window."""
    by_month = outages.withColumns(year_and_month("start_date")).groupBy(
        "year", "month"
    )
    totals = by_month.agg(
        weighted_total("complaint_count", WARD_ROWS).alias("complaint_count")
    )
    rank_window = Window.orderBy(desc("complaint_count"), "year", "month")
    return totals.withColumn("peak_rank", row_number().over(rank_window))


def complaint_ward_hotspots(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all affected wards by total outage complaints, and flag the top five."""
    hotspots = rank_ward_hotspots(
        outage_fact(RawTables(spark, input_dir), "resolution_action")
    )
    store = Store(spark, output_dir)
    return store.publish(
        "complaint_ward_hotspots", hotspots, order_by=["hotspot_rank"], database=True
    )


def complaint_month_heatmap(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum complaints by month, counting them once per affected ward, and rank the months to identify peaks."""
    outages = outage_events(
        RawTables(spark, input_dir)["supply_disruptions"],
        "start_date",
        "complaint_count",
    )
    store = Store(spark, output_dir)
    return store.publish(
        "complaint_month_heatmap", month_heatmap(outages), order_by=["peak_rank"]
    )


def complaint_drivers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test whether complaints correlate more strongly with outage duration or with the affected population.

    Both correlations use the same rows. Duration is the stronger driver only if its ``|r|`` is strictly larger.
    """
    duration_col = "duration_hours"
    population_col = "population_affected"
    outages = outage_events(
        RawTables(spark, input_dir)["supply_disruptions"],
        duration_col,
        population_col,
        "complaint_count",
    )
    pairs = [(duration_col, "complaint_count"), (population_col, "complaint_count")]
    correlations = correlation_tests(repeat_per_ward(outages.dropna()), pairs)
    factor = col("variable_a")

    def abs_correlation(col_name: str) -> Column:
        return F.max(when(factor == col_name, F.abs("r"))).over(Window.partitionBy())

    stronger_factor = when(
        abs_correlation(duration_col) > abs_correlation(population_col), duration_col
    ).otherwise(population_col)
    return correlations.select(
        factor.alias("driver"),
        "n",
        "r",
        "p_value",
        (factor == stronger_factor).alias("is_stronger"),
    )
