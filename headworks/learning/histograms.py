"""Histogram-based gradient boosting for tables that are too large to cache row by row.

MLlib keeps several objects per row and scans all of them for every level of every tree. Here each feature value is
packed into a one-byte bin index, and each pass builds histograms with vectorized operations. Every pass uses all rows,
and losses, gains and leaf values match MLlib's. As in MLlib, only the bin edges are computed from a sample.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from headworks.functions.numeric import zero_if_null
from headworks.operators.sampling import SEED

_BINS = 32
_BIN_SAMPLE_SIZE = 10_000

# Each tree is a list of nodes, root first. A leaf holds a value and points to itself.
Forest = list[list[dict]]


def _compute_bin_edges(sample: np.ndarray) -> np.ndarray:
    """Return approximately equal-frequency bin edges, placed at midpoints between adjacent sample values."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < _BINS:
        return midpoints
    rank_errors = np.abs(
        np.cumsum(counts)[:-1, None] - np.arange(1, _BINS) * len(sample) / _BINS
    )
    return midpoints[np.unique(rank_errors.argmin(axis=0))]


def _pack_binned_rows(df: DataFrame, edges: Sequence[np.ndarray]) -> RDD:
    """Bin the features and serialize each Arrow batch as one block of bin indices, labels and weights."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *values, labels, weights = (column.to_numpy() for column in batch.columns)
            bins = np.array(list(map(np.searchsorted, edges, values)), np.uint8)
            yield pa.record_batch(
                [[arr.tobytes()] for arr in (bins, labels, weights)],
                ["bins", "labels", "weights"],
            )

    return df.mapInArrow(pack, "bins binary, labels binary, weights binary").rdd


def _tree_to_lookup(
    tree: list[dict],
) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """Return a tree's splits, and lookup tables from a bitmask of split outcomes to the leaf index and value."""
    splits = [(node_id, node) for node_id, node in enumerate(tree) if "feature" in node]
    bitmasks = np.arange(1 << len(splits))
    leaves = np.zeros(1 << len(splits), np.intp)
    for position, (node_id, node) in enumerate(splits, 1):
        leaves = np.where(
            leaves == node_id,
            node["left"] + (bitmasks >> len(splits) - position & 1),
            leaves,
        )
    values = np.array([node.get("value", 0.0) for node in tree])
    return (
        [(node["feature"], node["bin"]) for _, node in splits],
        leaves,
        values[leaves],
    )


def _compute_histograms(
    blocks: RDD, n_features: int, forest: Forest, log_odds: bool
) -> np.ndarray:
    """Aggregate the row count, weight and weighted target by node, feature and bin for the forest's last tree."""
    *fitted_trees, (current_splits, leaves, _) = map(_tree_to_lookup, forest)
    n_nodes = len(forest[-1])

    def eval_splits(bins: np.ndarray, splits: list[tuple[int, int]]) -> np.ndarray:
        bitmasks = np.zeros(bins.shape[1], np.min_scalar_type(1 << len(splits)))
        for feature, split_bin in splits:
            bitmasks += bitmasks + (bins[feature] > split_bin)
        return bitmasks

    def aggregate(partition: Iterator[tuple]) -> Iterator[np.ndarray]:
        totals = np.zeros((3, n_features, n_nodes * _BINS))
        for block in partition:
            bins = np.frombuffer(block[0], np.uint8).reshape(n_features, -1)
            labels, weights = map(np.frombuffer, block[1:])
            targets = 2 * labels - 1 if log_odds else labels
            if fitted_trees:
                preds = sum(
                    values.take(eval_splits(bins, splits))
                    for splits, _, values in fitted_trees
                )
                targets = (
                    4 * targets / (1 + np.exp(2 * targets * preds))
                    if log_odds
                    else 2 * (targets - preds)
                )
            offsets = (_BINS * leaves).take(eval_splits(bins, current_splits))
            stats = (None, weights, weights * targets)
            for feature in range(n_features):
                indices = offsets + bins[feature]
                for total, stat in zip(totals, stats):
                    total[feature] += np.bincount(indices, stat, n_nodes * _BINS)
        yield totals

    return (
        blocks.mapPartitions(aggregate)
        .treeReduce(add)
        .reshape(3, n_features, n_nodes, _BINS)
        .transpose(2, 0, 1, 3)
    )


@dataclass(frozen=True)
class HistogramBoosting:
    """Gradient boosting with ``trees`` trees of maximum depth ``depth`` and at least ``min_rows`` rows per leaf.

    ``step`` is the learning rate, applied to every tree except the first.
    """

    trees: int
    depth: int
    step: float
    min_rows: int

    def fit(
        self,
        df: DataFrame,
        n_rows: int,
        features: Sequence[str],
        label: str,
        weight: Column,
        log_odds: bool,
    ) -> Forest:
        """Fit trees that predict a numeric label, or the log-odds of a 0/1 label.

        ``df`` is a materialized DataFrame with ``n_rows`` rows. Null features are treated as 0.
        """
        columns = (
            *(zero_if_null(col(name).cast("double")) for name in features),
            col(label),
            weight,
        )
        train_df = df.select(
            *(column.cast("double").alias(f"_{i}") for i, column in enumerate(columns))
        )
        sample = train_df.sample(min(_BIN_SAMPLE_SIZE / n_rows, 1.0), SEED).toArrow()
        edges = [
            _compute_bin_edges(column.to_numpy())
            for column in sample.columns[: len(features)]
        ]
        blocks = _pack_binned_rows(train_df, edges).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        forest = []
        try:
            for tree_index in range(self.trees):
                forest.append(tree := [{"right": 0}])
                level = range(1)
                for _ in range(self.depth):
                    histograms = _compute_histograms(
                        blocks, len(features), forest, log_odds
                    )
                    for leaf in level:
                        self._split(
                            tree,
                            leaf,
                            histograms[leaf],
                            self.step if tree_index else 1.0,
                        )
                    if not (level := range(level.stop, len(tree))):
                        break
        finally:
            blocks.unpersist()
        for node in (node for tree in forest for node in tree):
            if "feature" in node:
                node["threshold"] = float(edges[node["feature"]][node.pop("bin")])
            elif log_odds:
                node["value"] *= 2
        return forest

    def _split(
        self, tree: list[dict], leaf: int, histogram: np.ndarray, learning_rate: float
    ) -> None:
        """Split a leaf on the feature and bin that reduce the squared error most, if any valid split reduces it."""
        left = histogram.cumsum(axis=2)
        right = left[:, :, -1:] - left
        with np.errstate(divide="ignore", invalid="ignore"):
            means = left[2] / left[1], right[2] / right[1]
        is_valid = (np.minimum(left[0], right[0]) >= self.min_rows) & (
            left[1] * right[1] > 0
        )
        gains = np.where(is_valid, means[0] - means[1], 0) ** 2 * left[1] * right[1]
        feature, split_bin = divmod(int(gains.argmax()), _BINS)
        if not gains[feature, split_bin]:
            tree[leaf]["value"] = learning_rate * float(means[0][0, -1])
            return
        tree[leaf] = {
            "feature": feature,
            "bin": split_bin,
            "left": len(tree),
            "right": len(tree) + 1,
        }
        for mean in means:
            tree.append(
                {
                    "right": len(tree),
                    "value": learning_rate * float(mean[feature, split_bin]),
                }
            )
