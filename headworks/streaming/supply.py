"""Streaming jobs over supply readings: alerts, monthly city aggregates and ward status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    lit,
    reverse,
    sort_array,
    try_element_at,
)

from headworks.functions import water
from headworks.functions.calendar import year_and_month
from headworks.functions.numeric import array_mean, zero_if_null
from headworks.operators.aggregates import mean_columns, collect_recent_rows
from headworks.operators.joins import join_dimension
from headworks.operators.skew import SALT_COLUMN, deduplicate_colocated
from headworks.plans.warehouse.cleaning import clean_values
from headworks.plans.warehouse.dimensions import CITY_MONTH
from headworks.plans.warehouse.facts import SHORT_ROLL_WEEKS, with_loss_benchmark
from headworks.sources.keyed_table import KeyedTable
from headworks.streaming.feed import Feed

READINGS_TABLE = "supply_records"

_MONTHLY_MEASURES = (
    "actual_supply_mld",
    "demand_mld",
    "supply_deficit_mld",
    "supply_efficiency_pct",
    "nrw_pct",
)
_STATUS_FIELDS = (
    "supply_id",
    "city_id",
    "date",
    "supply_deficit_mld",
    "hours_of_supply",
)


def stream_supply_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one alert for each new reading with efficiency below 50%, partitioned by city.

    Readings are filtered before deduplication, so the state store holds only alert IDs.
    """
    job = Feed(spark, "supply_alerts", input_dir, output_dir)
    columns = (
        "supply_id",
        "ward_id",
        "city_id",
        "date",
        "supply_efficiency_pct",
        "hours_of_supply",
    )
    anomalies = (
        job.arrivals(READINGS_TABLE)
        .where(water.is_anomaly())
        .select(*columns, "supply_deficit_mld", "nrw_pct")
    )
    alerts = clean_values(job.first_deliveries(anomalies, READINGS_TABLE))
    alerts = with_loss_benchmark(alerts, job.raw["cities"], "city_name")
    hot_wards = job.hot_keys(READINGS_TABLE, "ward_id")
    alerts = join_dimension(
        alerts,
        job.raw["wards"],
        "ward_id",
        "ward_type",
        hot=hot_wards,
        row_id="supply_id",
    )
    severity = water.deficit_severity_label().alias("deficit_severity_label")
    alerts = alerts.select(
        *columns, "city_name", "ward_type", severity, "nrw_vs_benchmark"
    )
    # Salt hot cities to spread their writes across tasks; a small city still gets one file per batch.
    salted_df = (
        job.hot_keys(READINGS_TABLE, "city_id")
        .scatter(alerts, "supply_id")
        .repartition("city_id", SALT_COLUMN)
    )
    return job.append(salted_df.drop(SALT_COLUMN), "city_id")


def stream_city_monthly_supply(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert monthly supply, demand and loss aggregates per city. Late readings update their event-time month."""
    job = Feed(spark, "city_monthly_supply", input_dir, output_dir)
    stream_df = job.arrivals(READINGS_TABLE).select(
        "supply_id", "city_id", "date", *_MONTHLY_MEASURES
    )
    readings = clean_values(
        job.first_deliveries(stream_df, READINGS_TABLE)
    ).withColumns(year_and_month("date"))
    monthly_df = readings.groupBy(*CITY_MONTH).agg(
        count("*").alias("record_count"),
        count_if(water.is_anomaly()).alias("anomaly_count"),
        *mean_columns(*_MONTHLY_MEASURES),
    )
    table = KeyedTable(job.store, job.name, CITY_MONTH, monthly_df.schema)
    job.for_each_batch(monthly_df, lambda batch, _: table.upsert(batch))
    return table.read()


def merge_recent_readings(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest four readings for each ward in a deduplicated batch, merged with its ``stored`` readings.

    Four rows of state per ward are enough: a redelivered reading is either among them and is deduplicated by
    the array union, or is too old to affect the result.
    """
    recent_df = collect_recent_rows(
        batch, "ward_id", ["date", "supply_id"], SHORT_ROLL_WEEKS
    )
    joined_df = join_dimension(
        recent_df, stored, "ward_id", col("recent").alias("earlier")
    )
    newest_first = sort_array(
        array_union("recent", coalesce("earlier", "recent")), asc=False
    )
    return joined_df.select(
        "ward_id", reverse(F.slice(newest_first, 1, SHORT_ROLL_WEEKS)).alias("recent")
    )


def ward_status(wards: DataFrame) -> DataFrame:
    """Derive each ward's latest reading, mean deficit, trend and tanker count from its ``recent`` readings."""
    deficits = col("recent.supply_deficit_mld")
    status_df = wards.select(
        "ward_id",
        *(element_at("recent", -1)[name].alias(name) for name in _STATUS_FIELDS),
        array_mean(deficits).alias("deficit_roll_4w_avg"),
        zero_if_null(
            element_at(deficits, -1) - try_element_at(deficits, lit(-2))
        ).alias("deficit_trend"),
        "recent",
    )
    return status_df.withColumn("recommended_tankers", water.recommended_tankers())


def stream_ward_status(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each ward's latest reading, four-week mean deficit, trend and tanker count.

    Readings are ordered by event date rather than arrival time, so late data is handled correctly.
    """
    job = Feed(spark, "ward_status", input_dir, output_dir)
    stream_df = job.arrivals(READINGS_TABLE).select("ward_id", *_STATUS_FIELDS)
    schema = ward_status(
        collect_recent_rows(
            stream_df, "ward_id", ["date", "supply_id"], SHORT_ROLL_WEEKS
        )
    ).schema
    table = KeyedTable(job.store, job.name, ["ward_id"], schema)
    hot_wards = job.hot_keys(READINGS_TABLE, "ward_id")

    def upsert_batch(batch: DataFrame, _: int) -> None:
        table.upsert(
            ward_status(
                merge_recent_readings(
                    deduplicate_colocated(batch, hot_wards), table.read()
                )
            )
        )

    job.for_each_batch(stream_df, upsert_batch)
    return table.read().drop("recent")
