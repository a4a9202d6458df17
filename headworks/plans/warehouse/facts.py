"""The three fact tables of the star schema: demand, supply and disruptions.

A ward reports about once a week, so a one-week lag is the ward's previous row ordered by date and id, regardless
of the gap between dates. Each large fact is shuffled once, by ward, which covers deduplication, window functions
and ward-level dimension joins. If the input is a prepared directory, facts are read instead of rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    explode,
    expr,
    lag,
    lit,
    nullif,
    quarter,
    stddev_samp,
    weekofyear,
)

from headworks.functions import calendar, water
from headworks.functions.encoding import flags_to_int
from headworks.functions.numeric import flag, zero_if_null
from headworks.operators.joins import broadcast_if_small, join_dimension
from headworks.operators.skew import HotKeys
from headworks.operators.windows import OrderedGroups, lag_or_current, trailing_window
from headworks.plans.warehouse import dimensions
from headworks.plans.warehouse.cleaning import clean_values
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

SHORT_ROLL_WEEKS = 4
LONG_ROLL_WEEKS = 12
DEMAND_LAGS = {"demand_lag_1w": 1, "demand_lag_2w": 2, "demand_lag_4w": 4}


def ward_timelines(stored: DataFrame, row_id: str) -> OrderedGroups:
    """Group rows by ward, ordered by date and id regardless of arrival order."""
    return OrderedGroups.measure(stored, "ward_id", ["date", row_id])


def _cast_to_double(column: str, alias: str | None = None) -> Column:
    return expr(f"double({column}) AS {alias or column}")


def with_demand_history(
    daily_demand: DataFrame,
    timelines: OrderedGroups | None = None,
    **extra_lags: Column,
) -> DataFrame:
    """Deduplicate and clean demand estimates, adding per-ward lags and rolling statistics.

    Null lags, such as in a ward's first rows, fall back to the four-week mean. Each entry in ``extra_lags`` adds a
    column with that expression's value in the ward's previous row, without filling nulls.
    """

    def build_history_columns(ward_window: WindowSpec) -> dict[str, Column]:
        demand = col("estimated_demand_mld")
        short_window = trailing_window(ward_window, SHORT_ROLL_WEEKS)
        return {
            **{
                name: lag(demand, offset).over(ward_window)
                for name, offset in DEMAND_LAGS.items()
            },
            "demand_roll_4w_avg": avg(demand).over(short_window),
            "demand_roll_12w_avg": avg(demand).over(
                trailing_window(ward_window, LONG_ROLL_WEEKS)
            ),
            "demand_roll_4w_std": zero_if_null(stddev_samp(demand).over(short_window)),
            **{
                name: lag(column).over(ward_window)
                for name, column in extra_lags.items()
            },
        }

    timelines = timelines or ward_timelines(daily_demand, "demand_id")
    estimates = clean_values(
        timelines.look_back(daily_demand, LONG_ROLL_WEEKS - 1, build_history_columns)
    )
    return estimates.withColumns(
        {name: coalesce(name, "demand_roll_4w_avg") for name in DEMAND_LAGS}
    )


def with_city_profile(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add the city's name, state and published benchmarks. An unmatched city gets an empty name and state."""
    return join_dimension(
        df,
        broadcast_if_small(cities),
        "city_id",
        "city_name",
        "state",
        _cast_to_double("actual_lpcd", "city_actual_lpcd"),
        _cast_to_double("nrw_pct", "city_nrw_pct"),
        _cast_to_double("avg_hours_supply_per_day", "city_avg_hours_supply"),
        _cast_to_double("metering_pct", "city_metering_pct"),
        defaults={"city_name": "", "state": ""},
    )


def with_ward_profile(
    df: DataFrame,
    wards: DataFrame,
    infrastructure: DataFrame,
    hot_keys: HotKeys | None,
    row_id: str,
) -> DataFrame:
    """Add the ward's attributes and latest pipe record. An unmatched ward gets an empty type with code -1."""
    enriched = join_dimension(
        df,
        wards,
        "ward_id",
        "ward_type",
        water.ward_type_code().alias("ward_type_encoded"),
        _cast_to_double("population_2019", "ward_population"),
        _cast_to_double("piped_connection_coverage_pct", "ward_coverage_pct"),
        _cast_to_double("metered_connections_pct", "ward_metering_pct"),
        col("has_slum_pocket").cast("int").alias("ward_has_slum"),
        defaults={"ward_type": "", "ward_type_encoded": -1, "ward_has_slum": 0},
        hot=hot_keys,
        row_id=row_id,
    )
    return join_dimension(
        enriched,
        dimensions.latest_pipes_by_ward(infrastructure),
        "ward_id",
        _cast_to_double("pipe_age_years"),
        water.pipe_condition_code().cast("double").alias("pipe_condition_encoded"),
        _cast_to_double("estimated_leakage_pct", "leakage_pct"),
        _cast_to_double("storage_tank_capacity_kl", "storage_capacity_kl"),
        col("has_scada_monitoring").cast("int").alias("has_scada"),
        defaults={"has_scada": 0},
        hot=hot_keys,
        row_id=row_id,
    )


def with_rainfall(df: DataFrame, rainfall_data: DataFrame) -> DataFrame:
    """Join rainfall features on city, year and month. Measures and flags default to 0 for unmatched months."""
    weather = dimensions.latest_rainfall_by_month(rainfall_data).withColumn(
        "rainy_days", _cast_to_double("rainy_days")
    )
    measures = ("rainfall_mm", "rainy_days", "rain_3m_sum", "rain_lag_1m")
    columns = (*measures, "is_drought_year", "is_flood_year", "is_monsoon_month")
    return join_dimension(
        df,
        broadcast_if_small(weather),
        dimensions.CITY_MONTH,
        *columns,
        defaults=dict.fromkeys(columns, 0),
    )


def demand_fact(raw: RawTables) -> DataFrame:
    """Return deduplicated demand estimates with calendar, history, city, ward, pipe and weather features."""
    if (prepared := raw.prepared("daily_demand")) is not None:
        return prepared
    estimates = raw["daily_demand"]
    timelines = ward_timelines(estimates, "demand_id")
    history = with_demand_history(estimates, timelines)
    season = calendar.season("month")
    fact = history.select(
        *estimates.columns,
        season.alias("season"),
        calendar.season_name(season).alias("season_name"),
        quarter("date").alias("quarter"),
        weekofyear("date").alias("week_of_year"),
        datediff("date", estimates.agg(F.min("date")).scalar()).alias(
            "days_from_start"
        ),
        calendar.is_festival_month("month").alias("is_festival_month"),
        *history.columns[len(estimates.columns) :],
    )
    fact = with_city_profile(fact, raw["cities"])
    fact = with_ward_profile(
        fact, raw["wards"], raw["infrastructure"], timelines.hot, "demand_id"
    )
    fact = with_rainfall(fact, raw["rainfall_data"])
    return fact.withColumn("deficit_expected", flag(col("season") == calendar.SUMMER))


def with_supply_targets(readings: DataFrame) -> DataFrame:
    """Add the model target columns: deficit flag, deficit severity and anomaly flag."""
    return readings.withColumns(
        {
            "has_deficit": flag(water.has_deficit()),
            "is_anomaly": flag(water.is_anomaly()),
            "deficit_severity": water.deficit_severity(),
            "deficit_severity_label": water.deficit_severity_label(),
        }
    )


def with_supply_history(
    supply_records: DataFrame, timelines: OrderedGroups | None = None
) -> DataFrame:
    """Deduplicate readings, adding the per-ward supply lag and four-week rolling means of supply and deficit."""

    def build_history_columns(ward_window: WindowSpec) -> dict[str, Column]:
        short_window = trailing_window(ward_window, SHORT_ROLL_WEEKS)
        return {
            "supply_lag_1w": lag_or_current("actual_supply_mld", ward_window),
            "supply_roll_4w_avg": avg("actual_supply_mld").over(short_window),
            "deficit_roll_4w_avg": avg("supply_deficit_mld").over(short_window),
        }

    timelines = timelines or ward_timelines(supply_records, "supply_id")
    return timelines.look_back(
        supply_records, SHORT_ROLL_WEEKS - 1, build_history_columns
    )


def with_loss_benchmark(
    df: DataFrame, cities: DataFrame, *city_columns: str
) -> DataFrame:
    """Add the city's published water loss benchmark and the percentage points by which ``nrw_pct`` exceeds it."""
    benchmark = _cast_to_double("nrw_pct", "city_nrw_benchmark")
    joined = join_dimension(
        df, broadcast_if_small(cities), "city_id", *city_columns, benchmark
    )
    return joined.withColumn(
        "nrw_vs_benchmark", col("nrw_pct") - col("city_nrw_benchmark")
    )


def supply_fact(raw: RawTables, timelines: OrderedGroups | None = None) -> DataFrame:
    """Return deduplicated readings with targets, history features and water loss relative to the city benchmark."""
    if (prepared := raw.prepared("supply_records")) is not None:
        return prepared
    records = raw["supply_records"]
    history = clean_values(with_supply_history(records, timelines))
    fact = with_supply_targets(history)
    target_columns = fact.columns[len(history.columns) :]
    history_columns = history.columns[len(records.columns) :]
    return with_loss_benchmark(
        fact.select(*records.columns, *target_columns, *history_columns), raw["cities"]
    )


def disruption_fact(supply_disruptions: DataFrame) -> DataFrame:
    """Deduplicate outages and explode them to one row per listed ward, repeating the event's full totals on each.

    Ward ids are not normalized. An empty entry yields a null ``ward_id``, so every event has at least one row.
    """
    # Duplicates are identical rows. Streaming keeps only ids in state; in batch, using all columns avoids two sorts.
    dedup_columns = (
        ["disruption_id"]
        if supply_disruptions.isStreaming
        else supply_disruptions.columns
    )
    events = flags_to_int(supply_disruptions.dropDuplicates(dedup_columns))
    exploded = events.withColumn("affected_wards", explode(water.affected_ward_items()))
    derived = {
        "affected_wards": nullif("affected_wards", lit("")),
        **calendar.year_and_month("start_date"),
    }
    return exploded.withColumns(derived).withColumnRenamed("affected_wards", "ward_id")


def outage_fact(raw: RawTables, *unwanted: str) -> DataFrame:
    """Read or build the disruption fact. ``unwanted`` columns, such as long notes, are dropped before any shuffle."""
    if (prepared := raw.prepared("supply_disruptions")) is not None:
        return prepared.drop(*unwanted)
    return disruption_fact(raw["supply_disruptions"].drop(*unwanted))


def fact_demand_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``fact_demand``: every estimate with calendar, history, city, ward, pipe and weather features."""
    return Store(spark, output_dir).write_table(
        "fact_demand", demand_fact(RawTables(spark, input_dir))
    )


def fact_supply_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``fact_supply``: every reading with targets, history features and loss relative to the city benchmark."""
    return Store(spark, output_dir).write_table(
        "fact_supply", supply_fact(RawTables(spark, input_dir))
    )


def fact_disruptions_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``fact_disruptions``: one row per outage and affected ward."""
    return Store(spark, output_dir).write_table(
        "fact_disruptions", outage_fact(RawTables(spark, input_dir))
    )
