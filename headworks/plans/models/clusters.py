"""K-means clustering of wards by water access, with clusters labelled from underserved to well served."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, desc, format_string, row_number

from headworks.functions.encoding import first_match
from headworks.functions.numeric import round_columns
from headworks.learning.clustering import ClusteringResult, fit_best_k_means
from headworks.operators.aggregates import mean_columns
from headworks.operators.joins import broadcast_if_small, join_dimension
from headworks.operators.windows import average_rank
from headworks.plans.warehouse.cleaning import supply_readings
from headworks.plans.warehouse.dimensions import ward_dimension
from headworks.session import run_concurrently, materialize
from headworks.sources.raw import RawTables
from headworks.sources.store import Store

PROFILES = "ward_cluster_profiles"

FEATURES = (
    "piped_connection_coverage_pct",
    "metered_connections_pct",
    "has_slum_pocket",
    "ward_type_encoded",
    "avg_supply_efficiency_pct",
    "avg_hours_supply",
)
ACCESS_FEATURES = (
    "piped_connection_coverage_pct",
    "avg_supply_efficiency_pct",
    "avg_hours_supply",
)
CLUSTER_COUNTS = (3, 4, 5, 6)
SLUM_HEAVY_THRESHOLD = 0.5


def build_access_features(wards: DataFrame, supply: DataFrame) -> DataFrame:
    """Build the six clustering features per ward, dropping wards with any missing feature."""
    supply_averages = supply.groupBy("ward_id").agg(
        avg("supply_efficiency_pct").alias("avg_supply_efficiency_pct"),
        avg("hours_of_supply").alias("avg_hours_supply"),
    )
    return (
        supply_averages.join(ward_dimension(wards), "ward_id")
        .select("ward_id", *FEATURES)
        .dropna()
    )


def label_clusters(profiles: DataFrame) -> DataFrame:
    """Label a small set of clusters by the sum of their ranks on coverage, efficiency and supply hours.

    The cluster with the highest share of slum-pocket wards is Slum-Heavy if that share exceeds 50%, unless it is
    also the best served.
    """
    global_window = Window.partitionBy()
    ranked = profiles.withColumn(
        "_access",
        sum(average_rank(feature, global_window) for feature in ACCESS_FEATURES),
    )
    access_rank = row_number().over(global_window.orderBy("_access", "cluster_id")) - 1
    has_max_slum_share = (
        row_number().over(global_window.orderBy(desc("has_slum_pocket"), "cluster_id"))
        == 1
    )
    cluster_name = first_match(
        [
            (access_rank == count("*").over(global_window) - 1, "Well-Served"),
            (
                has_max_slum_share & (col("has_slum_pocket") > SLUM_HEAVY_THRESHOLD),
                "Slum-Heavy",
            ),
            (access_rank == 0, "Underserved"),
        ],
        default=format_string("Moderately Served %d", access_rank),
    )
    return ranked.withColumn("cluster_name", cluster_name).drop("_access")


def build_cluster_profiles(assignments: DataFrame) -> DataFrame:
    return label_clusters(
        assignments.groupBy("cluster_id").agg(
            *mean_columns(*FEATURES), count("*").alias("n_wards")
        )
    )


def _cluster_wards(raw: RawTables) -> ClusteringResult:
    raw.require("wards", "supply_records")
    measures = ("supply_efficiency_pct", "hours_of_supply")
    supply = supply_readings(raw["supply_records"], "ward_id", *measures, by_ward=True)
    return fit_best_k_means(
        materialize(build_access_features(raw["wards"], supply)),
        FEATURES,
        CLUSTER_COUNTS,
    )


def ward_access_clusters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster wards by water access, choosing the number of clusters (3 to 6) by silhouette score.

    Profiles and assignments are published from the same fit, so they are always consistent.
    """
    store = Store(spark, output_dir)
    clustering = _cluster_wards(RawTables(spark, input_dir))
    profiles = store.write_table(PROFILES, build_cluster_profiles(clustering.assigned))
    ward_clusters = clustering.assigned.select("ward_id", "cluster_id")
    labelled_wards = join_dimension(
        ward_clusters, broadcast_if_small(profiles), "cluster_id", "cluster_name"
    )
    assignments, *_ = run_concurrently(
        spark,
        partial(store.publish, "ward_access_clusters", labelled_wards, database=True),
        partial(store.write_csv, PROFILES, round_columns(profiles, 3)),
        partial(
            store.write_csv, "ward_access_clusters_metrics", clustering.silhouettes
        ),
    )
    return assignments


def ward_cluster_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the clustering job and return each cluster's size, feature means and name."""
    store = Store(spark, output_dir)
    ward_access_clusters(spark, input_dir, store.root.path)
    return store.read_table(PROFILES)
