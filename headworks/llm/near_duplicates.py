"""Cluster near-duplicate documents with min-max hashing (Ji et al., 2013) and exact verification of every match.

1. Each permutation of a document's shingles gives two signature values, its minimum and its maximum. Signature bands
   are hashed to LSH buckets, and only documents that share a bucket are candidates.
2. Documents with identical shingle sets are linked immediately, and only the smallest id goes to the next step.
3. Candidates are partitioned into blocks of bounded size. A task compares the full sets of one block, together with
   the pivot (smallest id) of each of its buckets. This resolves a near-duplicate cluster of any size in linear time.
   If all candidates fit in two blocks, they are compared in a single pass and the remaining steps are skipped.
4. In buckets with many components, an exact upper bound prunes the members that share too few shingles with any
   other component. This resolves otherwise distinct documents with a long common passage, also in linear time.
5. Remaining members outside a bucket's largest component are compared with all its other members, one pair of
   blocks per task. Bucket sizes are not capped, so no candidate is lost.

Tasks emit only the edges that merge components, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from headworks.llm.arrays import (
    distinct_in_rows,
    mix64,
    lengths_to_offsets,
    ragged_range,
    row_sums,
    to_lists,
    to_struct,
)
from headworks.llm.components import connected_components
from headworks.llm.tasks import (
    batch_udf,
    bounded_slices,
    select_id_and_text,
    map_batches,
    pack_rows,
)
from headworks.llm.texts import TextBatch
from headworks.operators.aggregates import sum_or_zero
from headworks.operators.joins import broadcast_if_small, skew_aware_join
from headworks.session import materialize, materialized

BLOCK_SHINGLES = 400_000
# Fixed per-document overhead, added to its shingle count. It bounds the number of tiny documents in a block.
_ROW_WEIGHT = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of word shingles have a Jaccard similarity of at least ``min_percent``.

    The number of LSH bands is chosen so that the false negative rate for a pair exactly at the threshold is below
    ``miss_rate``. The rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "min_percent must be from 1 to 100, and a shingle needs a word"
            )

    @property
    def n_permutations(self) -> int:
        band_miss_rate = max(
            1 - (self.min_percent / 100) ** self.band_rows, self.miss_rate
        )
        return self.band_rows * math.ceil(math.log(self.miss_rate, band_miss_rate) / 2)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each ASCII-lowercased text, and their row offsets."""
        batch = TextBatch(texts)
        hashes, is_shingle = batch.window_hashes(
            batch.lower_word_hashes, self.shingle_words
        )
        is_shingle[batch.words.offsets[:-1][batch.n_words > 0]] = True
        return distinct_in_rows(
            hashes[is_shingle],
            lengths_to_offsets(row_sums(is_shingle, batch.words.offsets, np.int64)),
        )

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = self.shingle_sets(texts)
        return to_lists(shingles.view(np.int64), offsets)

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the signature of each non-empty set: its minima under all permutations, followed by its maxima.

        Two signatures match at any position with probability equal to the sets' similarity. A permutation's two
        positions are negatively correlated, so the match rate has lower variance than with twice as many minima.
        """
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        signatures = np.empty((2, self.n_permutations, len(starts)), np.uint32)
        for i, (factor, xor_mask) in enumerate(
            mix64(np.arange(self.n_permutations)).view(np.uint32).reshape(-1, 2)
        ):
            np.multiply(
                np.bitwise_xor(values, xor_mask, out=permuted), factor | 1, out=permuted
            )
            signatures[:, i] = np.minimum.reduceat(
                permuted, starts
            ), np.maximum.reduceat(permuted, starts)
        return signatures.reshape(2 * self.n_permutations, len(starts)).T

    def sketch(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        n_values = 2 * self.n_permutations
        salted_hashes = mix64(
            self.signatures(shingles, offsets[:-1][sizes > 0])
            + (np.arange(n_values) << 32)
        )
        buckets = salted_hashes.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
        digests = [
            blake2b(members, digest_size=12).hexdigest()
            for members in np.split(shingles, offsets[1:-1])
        ]
        bucket_offsets = lengths_to_offsets((sizes > 0) * (n_values // self.band_rows))
        return to_struct(
            n_shingles=sizes,
            digest=pa.array(digests),
            buckets=to_lists(buckets, bucket_offsets),
        )

    def components(
        self, sets: Sequence[np.ndarray], initial_labels: Sequence[int]
    ) -> np.ndarray:
        """Merge the components in ``initial_labels`` that contain similar shingle sets, keeping the smallest label.

        A pair is skipped if it is already connected, or if too many shingles of either occur in no other set.
        """
        labels = np.array(initial_labels)
        sizes = np.array([len(members) for members in sets])
        _, codes, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = counts[codes] > 1
        n_shared = row_sums(is_shared, lengths_to_offsets(sizes), np.int64)
        codes = codes[is_shared]
        offsets = lengths_to_offsets(n_shared)

        def filter_similar(
            probe: int, others: np.ndarray, overlap: np.ndarray
        ) -> np.ndarray:
            return others[
                100 * overlap
                >= self.min_percent * (sizes[probe] + sizes[others] - overlap)
            ]

        last_seen_in = np.full(len(counts), -1)
        candidates = np.flatnonzero(100 * n_shared >= self.min_percent * sizes)
        for start, probe in enumerate(candidates[:-1], 1):
            others = candidates[start:][labels[candidates[start:]] != labels[probe]]
            others = filter_similar(
                probe, others, np.minimum(n_shared[probe], n_shared[others])
            )
            if len(others):
                last_seen_in[codes[offsets[probe] : offsets[probe + 1]]] = probe
                in_both = (
                    last_seen_in[codes[ragged_range(offsets[others], n_shared[others])]]
                    == probe
                )
                matches = filter_similar(
                    probe,
                    others,
                    row_sums(in_both, lengths_to_offsets(n_shared[others]), np.int64),
                )
                labels_to_merge = labels[np.append(matches, probe)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels


def _find_candidate_buckets(
    sketches: DataFrame, resolved: DataFrame | None
) -> DataFrame:
    """Return the members of buckets with multiple documents, each with the bucket's smallest id as ``pivot``.

    Buckets that contain only ``resolved`` documents are skipped, as their components are already known.
    """
    needs_comparison = F.min("doc_id") < F.max("doc_id")
    if resolved is not None:
        sketches = sketches.join(broadcast_if_small(resolved), "doc_id", "left")
        needs_comparison &= F.max(col("component_id").isNull())
    members = sketches.withColumn("bucket", explode("buckets"))
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), needs_comparison.alias("is_open")
    )
    shared = materialize(buckets.where("is_open").drop("is_open"))
    return materialize(
        skew_aware_join(
            members.select("doc_id", "n_shingles", "bucket"), shared, "bucket", "doc_id"
        )
    )


def _assign_anchors(
    members: DataFrame, *extra_cols: str, apart: str | None = None
) -> DataFrame:
    """Return one row per document, with its ``weight`` and an ``anchor`` key hashed from its smallest pivot."""
    anchor = xxhash64(F.min("pivot"), *([F.max(apart)] if apart else []))
    weight = F.max("n_shingles") + _ROW_WEIGHT
    return materialize(
        members.groupBy("doc_id", *extra_cols).agg(
            anchor.alias("anchor"), weight.alias("weight")
        )
    )


def _assign_blocks(anchored: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each document a ``block`` by anchor, salting anchors whose total weight exceeds ``block_shingles``."""
    block_counts = anchored.groupBy("anchor").agg(
        ceil(F.sum("weight") / block_shingles).alias("n_blocks")
    )
    with_counts = skew_aware_join(
        anchored,
        materialize(block_counts.where("n_blocks > 1")),
        "anchor",
        "doc_id",
        "left",
    )
    salt = pmod(xxhash64("doc_id"), coalesce("n_blocks", lit(1)))
    return materialize(
        with_counts.withColumn("block", xxhash64("anchor", salt)).drop(
            "anchor", "weight", "n_blocks"
        )
    )


def _verify_candidates(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Repartition by ``tile``, compare the texts in each tile, and return the edges that merge existing components."""

    def iter_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in (
            full_batch[rows]
            for full_batch in batches
            for rows in bounded_slices(full_batch["text"])
        ):
            shingles, offsets = similarity.shingle_sets(batch["text"])
            yield from zip(
                batch["tile"].to_pylist(),
                batch["component"].to_pylist(),
                np.split(shingles, offsets[1:-1]),
            )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = []
        for _, rows in groupby(iter_shingle_sets(batches), key=lambda row: row[0]):
            _, labels, sets = zip(*rows)
            label_pairs = set(zip(labels, similarity.components(sets, labels).tolist()))
            edges += (
                {"node": old, "parent": new} for old, new in label_pairs if old != new
            )
            if len(edges) > 10_000:
                yield pa.RecordBatch.from_pylist(edges)
                edges = []
        if edges:
            yield pa.RecordBatch.from_pylist(edges)

    tiles = candidates.select("tile", "component", "text").repartition("tile")
    return map_batches(
        tiles.sortWithinPartitions("tile", "component"),
        find_edges,
        "node long, parent long",
    )


def _with_component(rows: DataFrame, components: DataFrame, name: str) -> DataFrame:
    parents = broadcast_if_small(
        components.select(col("node").alias("doc_id"), "parent")
    )
    return (
        rows.join(parents, "doc_id", "left")
        .withColumn(name, coalesce("parent", "doc_id"))
        .drop("parent")
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of buckets spanning multiple blocks and components; ``stray`` flags those outside the largest."""
    members = materialize(members.drop("stray", "stray_weight"))
    block_range = F.min("block").alias("low"), F.max("block").alias("high")
    weight = F.sum(col("n_shingles") + _ROW_WEIGHT).alias("weight")
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("size"), weight, *block_range
    )
    largest = F.max(struct("size", "component", "weight"))
    needs_comparison = (count("*") > 1) & (F.min("low") < F.max("high"))
    summary = largest["component"].alias("largest"), (
        F.sum("weight") - largest["weight"]
    ).alias("stray_weight")
    buckets = (
        component_stats.groupBy("bucket")
        .agg(*summary, needs_comparison.alias("is_open"))
        .where("is_open")
    )
    unresolved = skew_aware_join(
        members, materialize(buckets.drop("is_open")), "bucket", "doc_id"
    )
    return materialize(
        unresolved.withColumn("stray", col("component") != col("largest")).drop(
            "largest"
        )
    )


def _should_prune(unsettled: DataFrame, block_shingles: int) -> bool:
    """Check whether pruning saves work: it scans a bucket's texts twice, versus once per ``stray`` block to compare."""
    return not unsettled.where(col("stray_weight") > 2 * block_shingles).isEmpty()


def _prune_candidates(
    unsettled: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members that could still match a document from another component in the same bucket.

    A shingle unique to one component counts towards such a pair's union but never its intersection. A text's
    similarity is therefore at most: shared shingles / (all its shingles + the bucket's minimum unshared count).
    """

    def can_reach_threshold(union_size: Column) -> Column:
        return 100 * col("n_shared") >= similarity.min_percent * union_size

    components = broadcast_if_small(
        materialize(unsettled.select("doc_id", "component").distinct())
    )
    shingle_udf = batch_udf(texts.sparkSession, similarity.shingle_lists, "array<long>")
    sets = texts.join(components, "doc_id").withColumn("set", shingle_udf("text"))
    shingles = sets.selectExpr(
        "doc_id",
        "text_key",
        "component",
        "size(set) AS size",
        "explode_outer(set) AS shingle",
    )
    flagged = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    shared = skew_aware_join(
        shingles,
        materialize(flagged.where("is_shared").select("shingle")),
        "shingle",
        "doc_id",
    )
    counts = shared.groupBy("doc_id", "text_key", "size").agg(
        count("*").alias("n_shared")
    )

    best_case = F.max("n_shared").alias("n_shared"), F.min(
        col("size") - col("n_shared")
    ).alias("n_own")
    candidates = materialize(
        counts.where(can_reach_threshold(col("size"))).groupBy("doc_id").agg(*best_case)
    )
    members = unsettled.join(broadcast_if_small(candidates), "doc_id")
    min_unshared = materialize(
        members.groupBy("bucket").agg(F.min("n_own").alias("fewest_own"))
    )
    with_bounds = skew_aware_join(members, min_unshared, "bucket", "doc_id")
    return with_bounds.where(
        can_reach_threshold(expr("n_shared + n_own + fewest_own"))
    ).select(*unsettled.columns)


def _stray_routes(
    unsettled: DataFrame, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Put ``stray`` documents in separate blocks, and pair each of those with every block that shares a bucket.

    Returns the document-to-``block`` mapping and the block-to-``tile`` mapping, with one tile per block pair.
    """
    blocks = _assign_blocks(
        _assign_anchors(unsettled, "component", apart="stray"), block_shingles
    )
    members = unsettled.select("doc_id", "bucket", "stray").join(
        broadcast_if_small(blocks), "doc_id"
    )
    probe_blocks = collect_set(when(col("stray"), col("block"))).alias("strays")
    buckets = members.groupBy("bucket").agg(
        collect_set("block").alias("blocks"), probe_blocks
    )
    raw_pairs = buckets.withColumn("one", explode("strays")).select(
        "one", explode("blocks").alias("other")
    )
    pairs = raw_pairs.select(
        array_distinct(sort_array(array("one", "other"))).alias("blocks")
    ).distinct()
    return blocks, materialize(
        pairs.select(xxhash64("blocks").alias("tile"), explode("blocks").alias("block"))
    )


def _link_bucket_mates(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return verified edges that connect all similar documents sharing a bucket."""
    anchored = _assign_anchors(members)
    candidates = texts.join(
        broadcast_if_small(anchored.select("doc_id")), "doc_id", "left_semi"
    ).distinct()
    if anchored.agg(sum_or_zero("weight")).first()[0] <= 2 * block_shingles:
        return _verify_candidates(
            candidates.withColumns({"tile": lit(0), "component": col("doc_id")}),
            similarity,
        )

    candidates = materialize(candidates.withColumn("text_key", xxhash64("text")))
    doc_blocks = _assign_blocks(anchored, block_shingles)
    non_pivots = members.where(col("doc_id") != col("pivot")).join(
        broadcast_if_small(doc_blocks), "doc_id"
    )
    doc_tiles = doc_blocks.select("doc_id", col("block").alias("tile")).union(
        non_pivots.select("pivot", "block")
    )
    tiled = candidates.join(
        broadcast_if_small(materialize(doc_tiles.distinct())), "doc_id"
    )
    components = connected_components(
        _verify_candidates(tiled.withColumn("component", col("doc_id")), similarity)
    )

    # Pivots have already been compared with every member of their bucket.
    unresolved = _find_unresolved_members(
        _with_component(non_pivots, components, "component")
    )
    if _should_prune(unresolved, block_shingles):
        unresolved = _find_unresolved_members(
            _prune_candidates(unresolved, candidates, similarity)
        )
    if unresolved.isEmpty():
        return components
    blocks, tiles = map(broadcast_if_small, _stray_routes(unresolved, block_shingles))
    return components.union(
        _verify_candidates(
            candidates.join(blocks, "doc_id").join(tiles, "block"), similarity
        )
    )


def _cluster_documents(
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
    resolved: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return each row's sketch and the node-to-root component edges. ``resolved`` supplies known component ids."""
    texts = select_id_and_text(docs)
    sketch_udf = batch_udf(
        docs.sparkSession,
        similarity.sketch,
        "n_shingles long, digest string, buckets array<long>",
    )
    sketches = materialize(
        texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    eligible = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    ids = F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    dup_digests = materialize(
        eligible.groupBy("digest")
        .agg(*ids)
        .where(col("first") < col("last"))
        .drop("last")
    )
    flagged = skew_aware_join(eligible, dup_digests, "digest", "doc_id", "left")
    is_dup = coalesce(col("first") < col("doc_id"), lit(False))
    edges = _link_bucket_mates(
        _find_candidate_buckets(flagged.where(~is_dup), resolved),
        texts,
        similarity,
        block_shingles,
    )
    edges = edges.union(flagged.where(is_dup).select("doc_id", "first"))
    return sketches, connected_components(
        edges if resolved is None else edges.union(resolved)
    )


def _unchanged_components(earlier: DataFrame, versions: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for the ``earlier`` components with no updated or deleted documents."""
    changed = earlier.join(
        broadcast_if_small(versions), ["doc_id", "version"], "left_anti"
    )
    stale_components = materialize(changed.select("component_id").distinct())
    unchanged = skew_aware_join(
        earlier, stale_components, "component_id", "doc_id", "left_anti"
    )
    return materialize(unchanged.select("doc_id", "component_id"))


@materialized
def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    A text shorter than the shingle size forms a single shingle. A row without words, text or id is never matched and
    is kept. Rows with the same id count as one document with the matches of all their texts. ``block_shingles`` bounds
    task memory and does not affect the result.
    """
    sketches, components = _cluster_documents(docs, similarity, block_shingles)
    labelled = _with_component(
        sketches.select("doc_id", "n_shingles"), components, "component_id"
    )
    return labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


@materialized
def find_copies(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each distinct ``doc_id`` not kept by :func:`find_near_duplicates`, with the kept id as ``original``."""
    _, components = _cluster_documents(docs, similarity, block_shingles)
    return components.select(
        col("node").alias("doc_id"), col("parent").alias("original")
    )


@materialized
def track_components(
    docs: DataFrame,
    earlier: DataFrame | None = None,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each distinct ``doc_id`` with its :func:`find_near_duplicates` ``component_id`` and text ``version``.

    ``earlier`` is a previous result of this function, computed with the same similarity config before documents were
    updated, inserted or deleted. It only affects performance: a bucket is compared again if it contains a new
    document, or a member of a component with an updated or deleted document.
    """
    version = xxhash64(F.sum(xxhash64("text").cast("decimal(20, 0)")))
    versions = materialize(
        select_id_and_text(docs).groupBy("doc_id").agg(version.alias("version"))
    )
    resolved = None if earlier is None else _unchanged_components(earlier, versions)
    _, components = _cluster_documents(docs, similarity, block_shingles, resolved)
    return _with_component(versions, components, "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the unmodified rows that :func:`find_near_duplicates` keeps, deduplicated by id and text."""
    duplicate_ids = broadcast_if_small(
        find_copies(docs, similarity, block_shingles).select("doc_id")
    )
    deduplicated = pack_rows(docs).join(duplicate_ids, "doc_id", "left_anti")
    # Avoid shuffling the texts when ids are unique, as they are in most tables.
    if select_id_and_text(docs).groupBy("doc_id").count().where("count > 1").count():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id", "text_key").orderBy("text_key")
        )
        deduplicated = deduplicated.withColumn("copy_number", row_number).where(
            "copy_number = 1"
        )
    return deduplicated.select("row.*")
