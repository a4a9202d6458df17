"""Training tables: demand joined to supply, with median imputation and measures min-max scaled to [0, 1]."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headworks.operators.joins import join_children
from headworks.operators.medians import compute_column_ranges
from headworks.operators.sampling import in_sample
from headworks.operators.scaling import fill_with_medians, min_max_scale
from headworks.operators.skew import deduplicate_colocated, find_hot_keys
from headworks.plans.warehouse.cleaning import clean_values
from headworks.plans.warehouse.facts import (
    demand_fact,
    with_supply_targets,
    with_ward_profile,
)
from headworks.session import materialize
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

SAMPLE_FRACTION = 0.1

# Measures to scale, grouped by source.
DEMAND_MEASURES = ("estimated_demand_mld", "lpcd_used")
WARD_MEASURES = (
    "ward_population",
    "pipe_age_years",
    "leakage_pct",
    "storage_capacity_kl",
)
CONTEXT_MEASURES = ("rainfall_mm", "rain_3m_sum", "demand_roll_4w_avg", "demand_lag_1w")
SUPPLY_MEASURES = (
    "nrw_pct",
    "hours_of_supply",
    "supply_efficiency_pct",
    "actual_supply_mld",
    "supply_deficit_mld",
)
SAMPLE_MEASURES = (
    *DEMAND_MEASURES,
    *WARD_MEASURES,
    *CONTEXT_MEASURES,
    *SUPPLY_MEASURES,
)
FULL_MEASURES = (*DEMAND_MEASURES, *WARD_MEASURES, *SUPPLY_MEASURES)

# Numeric columns derived from the date. They have no nulls, so they skip imputation and remain integers.
_NUMERIC_CALENDAR_COLUMNS = {
    "year",
    "month",
    "season",
    "quarter",
    "week_of_year",
    "days_from_start",
    "is_festival_month",
    "deficit_expected",
}


def _scaled_names(measures: Sequence[str]) -> list[str]:
    return [f"{name}_scaled" for name in measures]


def fill_and_scale(
    materialized_df: DataFrame,
    fill_columns: Sequence[str],
    scale_columns: Sequence[str],
) -> DataFrame:
    """Impute ``fill_columns`` with exact medians, and add ``<name>_scaled`` for the subset in ``scale_columns``."""
    ranges = compute_column_ranges(materialized_df, fill_columns)
    scaled_exprs = (min_max_scale(name, ranges[name]) for name in scale_columns)
    return fill_with_medians(materialized_df, ranges).withColumns(
        dict(zip(_scaled_names(scale_columns), scaled_exprs))
    )


def build_model_sample(
    fact_demand: DataFrame, supply: DataFrame, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Return a uniform sample of the demand fact, left-joined to its supply readings.

    Sampling depends only on ``demand_id``, so readings of unsampled estimates are filtered out before any shuffle.
    ``supply`` is either the stored raw table or the stored fact table.
    """
    is_sampled = in_sample(fraction, "demand_id")
    readings = supply.where(is_sampled).select(
        "demand_id", "supply_id", *SUPPLY_MEASURES, "is_tanker_supplement"
    )
    readings = with_supply_targets(clean_values(readings))
    joined = join_children(
        fact_demand.where(is_sampled),
        readings,
        "demand_id",
        "supply_id",
        keep_childless=True,
    )
    joined = materialize(joined.select(*fact_demand.columns, *readings.columns[1:]))
    numeric_columns = [
        name
        for name, dtype in joined.dtypes
        if dtype in ("int", "double") and name not in _NUMERIC_CALENDAR_COLUMNS
    ]
    return fill_and_scale(joined, numeric_columns, SAMPLE_MEASURES)


def ml_sample_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``ml_sample``, a deterministic 10% sample of demand rows with their readings, for model prototyping.

    The stored table has all demand features and supply targets. Returns its keys and scaled measures.
    """
    raw = RawTables(spark, input_dir)
    sample = build_model_sample(demand_fact(raw), raw["supply_records"])
    stored_sample = Store(spark, output_dir).write_table("ml_sample", sample)
    return stored_sample.select(
        "demand_id",
        "supply_id",
        "ward_id",
        "city_id",
        "date",
        *_scaled_names(SAMPLE_MEASURES),
    )


def training_table_full(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join all demand estimates to their readings, impute nulls with exact medians, and scale to [0, 1].

    ``n_filled`` counts the imputed measures in each row, so that training can down-weight those rows.
    """
    raw = RawTables(spark, input_dir)
    demand = raw["daily_demand"].select("demand_id", "ward_id", *DEMAND_MEASURES)
    readings = raw["supply_records"].select("demand_id", "supply_id", *SUPPLY_MEASURES)
    hot_wards = find_hot_keys(demand, "ward_id")
    estimates = deduplicate_colocated(demand, hot_wards)
    estimates = with_ward_profile(
        estimates, raw["wards"], raw["infrastructure"], hot_wards, "demand_id"
    )
    joined = clean_values(
        join_children(
            estimates, readings, "demand_id", "supply_id", keep_childless=True
        )
    )
    n_filled = expr(" + ".join(f"int({name} IS NULL)" for name in FULL_MEASURES)).alias(
        "n_filled"
    )
    features = materialize(
        joined.select("demand_id", "supply_id", n_filled, *FULL_MEASURES)
    )
    return fill_and_scale(features, FULL_MEASURES, FULL_MEASURES).drop(*FULL_MEASURES)
