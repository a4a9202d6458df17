"""K-means with the number of clusters selected by silhouette score.

MLlib samples its initial centres by row position, so its result depends on partitioning. This implementation runs
several initialisations per K on a bounded, hash-based sample and refines the best one on the full dataset. All values
of K share the same passes, and cluster IDs are assigned by sorting the centres.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    map_from_arrays,
    struct,
    transform,
    var_pop,
    xxhash64,
)

from headworks.functions.numeric import share
from headworks.operators.sampling import SEED
from headworks.operators.scaling import standardize_columns

N_INIT = 10
INIT_SAMPLE_SIZE = 5_000

# The fit has converged once no centre moves by more than this many standard deviations.
_TOLERANCE = 0.005


@dataclass(frozen=True)
class ClusteringResult:
    """Input rows with a contiguous, zero-based ``cluster_id``, and the mean ``silhouette`` per candidate ``k``."""

    assigned: DataFrame
    silhouettes: DataFrame


def _run_k_means_once(
    points: np.ndarray, counts: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means++ initialisation and Lloyd's algorithm on the sample, returning the cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.einsum("ij,ij->i", diffs, diffs)
                for diffs in (points - centre for centre in centres)
            ]
        )

    centres, sampling_weights = points[:0], counts
    while len(centres) < k:
        centres = np.vstack(
            [
                centres,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
        sampling_weights = counts * squared_distances(centres).min(axis=0)
    cost = np.inf
    while (
        new_cost := counts @ (distances := squared_distances(centres)).min(axis=0)
    ) < cost:
        assignments = distances.argmin(axis=0)
        member_weights = (assignments == np.unique(assignments)[:, None]) * counts
        cost, centres = new_cost, member_weights @ points / member_weights.sum(
            axis=1, keepdims=True
        )
    return cost, centres


def _select_initial_centres(
    points: np.ndarray, counts: np.ndarray, k: int
) -> np.ndarray:
    rng = np.random.default_rng([SEED, k])
    return min(
        (_run_k_means_once(points, counts, k, rng) for _ in range(N_INIT)),
        key=lambda run: round(run[0], 6),
    )[1]


def _squared_distances(features: Sequence[str], centres: np.ndarray) -> list[str]:
    def build_distance_sql(centre: list[float]) -> str:
        return " + ".join(
            f"({name} - {mean!r}D) * ({name} - {mean!r}D)"
            for name, mean in zip(features, centre)
        )

    return list(map(build_distance_sql, centres.tolist()))


def _nearest_cluster_id(features: Sequence[str], centres: np.ndarray) -> Column:
    candidates = (
        f"struct({dist} AS far, {i} AS id)"
        for i, dist in enumerate(_squared_distances(features, centres))
    )
    return expr(f"array_min(array({', '.join(candidates)})).id")


def _run_lloyd_iterations(
    points_df: DataFrame, features: Sequence[str], centres: Mapping[int, np.ndarray]
) -> tuple[dict[int, np.ndarray], dict[int, list[float]]]:
    """Run Lloyd's algorithm on all rows. Return the centres (sorted ascending) and cluster variances for each K."""
    while True:
        centres = {
            k: coords[np.lexsort(coords.round(6).T[::-1])]
            for k, coords in centres.items()
        }
        assignments = (
            struct(
                lit(k).alias("k"),
                _nearest_cluster_id(features, coords).alias("cluster"),
            )
            for k, coords in centres.items()
        )
        grouped = points_df.select(*features, inline(array(*assignments))).groupBy(
            "k", "cluster"
        )
        cluster_stats = sorted(
            grouped.agg(
                array(*map(avg, features)), sum(map(var_pop, features))
            ).collect()
        )
        means = {
            k: np.array([mean for row_k, _, mean, _ in cluster_stats if row_k == k])
            for k in centres
        }
        if all(
            len(means[k]) == len(coords) and abs(means[k] - coords).max() <= _TOLERANCE
            for k, coords in centres.items()
        ):
            return centres, {
                k: [variance for row_k, _, _, variance in cluster_stats if row_k == k]
                for k in centres
            }
        centres = means


def _silhouette(
    features: Sequence[str], centres: np.ndarray, variances: Sequence[float]
) -> Column:
    """Approximate a point's silhouette score in constant time.

    The exact score compares a point's mean distance to the members of its own cluster and of the next nearest one,
    which requires all pairwise distances. This uses the root mean square distance instead, since it can be computed
    from a cluster's centre and variance alone.
    """

    def compute_score(ranked_distances: Column) -> Column:
        intra_dist = ranked_distances[0]
        inter_dist = array_min(F.slice(ranked_distances, 2, len(centres)))
        return share(inter_dist - intra_dist, greatest(intra_dist, inter_dist))

    pairs = zip(_squared_distances(features, centres), variances)
    clusters = ", ".join(
        f"struct({dist} AS far, {variance!r}D AS variance)" for dist, variance in pairs
    )
    distances = expr(
        f"transform(sort_array(array({clusters})), cluster -> sqrt(cluster.far + cluster.variance))"
    )
    return transform(array(distances), compute_score)[0]


def fit_best_k_means(
    materialized_df: DataFrame,
    features: Sequence[str],
    k_values: Sequence[int],
    seeding_points: int = INIT_SAMPLE_SIZE,
) -> ClusteringResult:
    """Cluster the standardised features for each candidate K, and select the K with the best silhouette score.

    The result is empty unless the number of distinct points exceeds the largest K.
    """
    z_scores = {
        f"_axis_{i}": score
        for i, score in enumerate(standardize_columns(materialized_df, features))
    }
    points_df = materialized_df.withColumns(z_scores)
    scaled_cols = list(z_scores)
    # Hash in single precision to ignore the trailing digits of averages, which depend on summation order.
    sample_hash = xxhash64(*(col(name).cast("float") for name in features)).alias(
        "draw"
    )
    distinct_df = points_df.groupBy(sample_hash).agg(
        count("*"), *map(F.min, scaled_cols)
    )
    sample = np.array(
        [row[1:] for row in distinct_df.orderBy("draw").take(seeding_points)]
    )
    if len(sample) <= max(k_values):
        return ClusteringResult(
            materialized_df.limit(0).withColumn("cluster_id", lit(0)),
            _silhouette_table(materialized_df, {}),
        )

    centres, variances = _run_lloyd_iterations(
        points_df,
        scaled_cols,
        {k: _select_initial_centres(sample[:, 1:], sample[:, 0], k) for k in k_values},
    )
    means = points_df.agg(
        *(avg(_silhouette(scaled_cols, centres[k], variances[k])) for k in k_values)
    ).first()
    silhouettes = dict(zip(k_values, means))
    cluster_id = _nearest_cluster_id(
        scaled_cols, centres[max(silhouettes, key=silhouettes.get)]
    ).alias("cluster_id")
    return ClusteringResult(
        points_df.select(*materialized_df.columns, cluster_id),
        _silhouette_table(materialized_df, silhouettes),
    )


def _silhouette_table(df: DataFrame, scores: dict[int, float]) -> DataFrame:
    entries = map_from_arrays(lit(list(scores)), lit(list(scores.values()))).cast(
        "map<int, double>"
    )
    return df.sparkSession.range(1, numPartitions=1).select(
        explode(entries).alias("k", "silhouette")
    )
