"""Pipe network health reports: risk map, high-risk ward list and city summaries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from headworks.functions import water
from headworks.functions.encoding import bin_right_closed, map_values
from headworks.functions.numeric import round_half_even, weighted_sum
from headworks.operators.joins import broadcast_if_small, join_dimension
from headworks.operators.windows import with_global_row_number
from headworks.plans.warehouse.dimensions import infrastructure_dimension
from headworks.session import run_concurrently, materialize
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

# Colours and age bins for the health map. Bins are right-closed.
CONDITION_COLORS = {"Good": "Green", "Fair": "Amber", "Poor": "Red"}
AGE_EDGES = (0, 10, 25, 40, 100)
AGE_CATEGORIES = ("New (0-10y)", "Mid (10-25y)", "Aging (25-40y)", "Old (40y+)")

# Normalisation divisors and weights for the risk score, in order: age, leakage, condition code.
RISK_SCALES = (60, 100, 2)
RISK_WEIGHTS = (0.4, 0.4, 0.2)


def pipe_risk_score(poor_is_riskier: bool = False) -> Column:
    """Return the weighted sum of normalised age, leakage and condition, or null if any input is null.

    The established formula adds the condition code, where Good is highest. ``poor_is_riskier`` inverts the code.
    """
    condition_code = col("pipeline_condition_encoded")
    condition = (
        len(water.PIPE_CONDITIONS) - 1 - condition_code
        if poor_is_riskier
        else condition_code
    )
    components = (col("pipe_age_years"), col("estimated_leakage_pct"), condition)
    scaled = (component / scale for component, scale in zip(components, RISK_SCALES))
    return round_half_even(weighted_sum(zip(scaled, RISK_WEIGHTS)), 3)


def health_map(
    pipes: DataFrame, wards: DataFrame, cities: DataFrame, poor_is_riskier: bool = False
) -> DataFrame:
    """Enrich the infrastructure dimension with location, risk score, condition colour and age category."""
    joined = join_dimension(pipes, wards, "ward_id", "ward_name", "ward_type")
    joined = join_dimension(
        joined,
        broadcast_if_small(cities),
        "city_id",
        "city_name",
        "state",
        "zone",
        "climate_zone",
    )
    return joined.withColumns(
        {
            "risk_score": pipe_risk_score(poor_is_riskier),
            "condition_color": map_values("pipeline_condition", CONDITION_COLORS),
            "age_category": bin_right_closed(
                "pipe_age_years", AGE_EDGES, AGE_CATEGORIES
            ),
        }
    )


def _health_map_from_raw(raw: RawTables) -> DataFrame:
    return health_map(
        infrastructure_dimension(raw["infrastructure"]), raw["wards"], raw["cities"]
    )


def infra_health_map(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the health map with a risk score, condition colour and age category for each pipe record.

    The stored table includes every infrastructure dimension column; only those shown on the map are returned.
    """
    stored = Store(spark, output_dir).publish(
        "infra_health_map", _health_map_from_raw(RawTables(spark, input_dir))
    )
    return stored.select(
        "infra_id",
        "ward_id",
        "city_id",
        "pipeline_material",
        "pipe_age_years",
        "pipeline_condition",
        "estimated_leakage_pct",
        "last_major_repair_year",
        "ward_name",
        "ward_type",
        "city_name",
        "state",
        "zone",
        "climate_zone",
        "risk_score",
        "condition_color",
        "age_category",
    )


def infra_high_risk_wards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all wards with pipes over 40 years old by descending leakage to prioritise replacement."""
    report_cols = (
        "ward_name",
        "city_name",
        "state",
        "zone",
        "pipe_age_years",
        "pipeline_condition",
        "estimated_leakage_pct",
        "pipeline_material",
        "last_major_repair_year",
        "risk_score",
    )
    old_pipes = _health_map_from_raw(RawTables(spark, input_dir)).where(
        water.has_old_pipes()
    )
    leakage = col("estimated_leakage_pct")
    sort_keys = [leakage.isNull(), -leakage, "ward_id", "infra_id"]
    ranked = with_global_row_number(
        materialize(old_pipes.select("infra_id", "ward_id", *report_cols)),
        "list_position",
        sort_keys,
    )
    ranked = ranked.select("ward_id", "list_position", *report_cols)
    return Store(spark, output_dir).publish(
        "infra_high_risk_wards", ranked, order_by=["list_position"]
    )


def infra_city_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise pipe age, leakage and the percentages of poor and old networks per city with a non-null state."""
    raw = RawTables(spark, input_dir)
    ward_count = count("*")
    old_pipe_count = count_if(water.has_old_pipes())
    metrics = (
        raw["infrastructure"]
        .groupBy("city_id")
        .agg(
            avg("pipe_age_years").alias("avg_pipe_age"),
            avg("estimated_leakage_pct").alias("avg_leakage_pct"),
            (100 * count_if(water.has_poor_pipes()) / ward_count).alias(
                "pct_poor_condition"
            ),
            (100 * old_pipe_count / ward_count).alias("pct_old_pipes"),
            ward_count.alias("total_wards"),
            old_pipe_count.alias("critical_wards"),
        )
    )
    cities = (
        raw["cities"].select("city_id", "city_name", "state").where("state IS NOT NULL")
    )
    return Store(spark, output_dir).publish(
        "infra_city_summary", cities.join(metrics, "city_id"), decimals=2
    )


def infra_material_condition_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count wards by pipe material and by pipe condition for each city name. Unmatched cities are excluded."""
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    attributes = {"material": "pipeline_material", "condition": "pipeline_condition"}
    value_cols = [
        col(column).alias(attribute) for attribute, column in attributes.items()
    ]
    unpivoted = (
        raw["infrastructure"]
        .unpivot("city_id", value_cols, "attribute", "category")
        .dropna()
    )
    city_counts = (
        unpivoted.groupBy(*unpivoted.columns).count().join(raw["cities"], "city_id")
    )
    counts = city_counts.groupBy("attribute", "city_name", "category").agg(
        F.sum("count").alias("ward_count")
    )
    counts = store.write_table("infra_material_condition_counts", counts)

    def export_counts(attribute: str) -> None:
        subset = counts.where(col("attribute") == attribute).drop("attribute")
        store.write_csv(
            f"infra_{attribute}_counts",
            subset.withColumnRenamed("category", attributes[attribute]),
        )

    run_concurrently(
        spark, *(partial(export_counts, attribute) for attribute in attributes)
    )
    return counts
