import itertools
import random

import numpy as np
import pytest

from headworks.llm import near_duplicates, queries
from headworks.llm.components import connected_components
from headworks.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_copies,
    find_near_duplicates,
)
from headworks.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
    split_into_words,
)
from tests.support import SMALL, create_df

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, min_percent=85)


def compute_shingles(text: str | None, width: int) -> set:
    words = [word.encode().lower() for word in split_into_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def compute_reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def deduplicate_brute_force(rows, similarity: SimilarityConfig) -> list[tuple]:
    shingles = {
        doc_id: compute_shingles(text, similarity.shingle_words)
        for doc_id, text in rows
    }

    def is_near_duplicate(left, right) -> bool:
        overlap = len(shingles[left] & shingles[right])
        return (
            0
            < 100 * overlap
            >= similarity.min_percent
            * (len(shingles[left]) + len(shingles[right]) - overlap)
        )

    roots = compute_reference_components(
        shingles,
        (
            pair
            for pair in itertools.combinations(shingles, 2)
            if is_near_duplicate(*pair)
        ),
    )
    return sort_rows(
        (doc_id, len(shingles[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in shingles
    )


def replace_random_words(words: list[str], n_edits: int, rng: random.Random) -> str:
    positions = rng.sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{rng.random()}" if i in positions else word
        for i, word in enumerate(words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build a near-threshold cluster, a chain with dissimilar ends, pairs at and just below the threshold, and duplicates."""
    rng = random.Random(0)
    words = prose(1, 400).split()
    cluster = [
        replace_random_words(words[:100], rng.randint(1, 3), rng) for _ in range(120)
    ]
    cluster += [replace_random_words(text.split(), 1, rng) for text in cluster[:40]]
    chain = [
        " ".join(words[100 + offset : 200 + offset]) for offset in range(0, 200, 5)
    ]
    boundary_cases = [prose(2, 102), prose(2, 87), prose(3, 102), prose(3, 86)]
    texts = [
        *cluster,
        *chain,
        *boundary_cases,
        "Two Words",
        "two \n words",
        "É x",
        "é x",
        *[prose(4)] * 700,
    ]
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    similarity = SimilarityConfig()
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**63, (4000, 4)).astype(np.uint64)
    starts = np.arange(0, 3 * len(hashes), 3)
    left, right = (
        similarity.signatures(subset.ravel(), starts)
        for subset in (hashes[:, :3], hashes[:, 1:])
    )
    estimates = (left == right).mean(axis=1)
    assert left.shape[1] == 2 * similarity.n_permutations
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.003)
        and estimates.var() < 0.8 * 0.25 / left.shape[1]
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), TRIGRAM_SIMILARITY, SimilarityConfig(min_percent=100)],
)
def test_lsh_band_count_meets_miss_rate_at_threshold(similarity):
    n_bands = 2 * similarity.n_permutations // similarity.band_rows
    assert (
        1 - (similarity.min_percent / 100) ** similarity.band_rows
    ) ** n_bands <= similarity.miss_rate


@pytest.mark.parametrize(
    ("block_shingles", "max_broadcast_bytes"), [(400_000, 10**9), (600, 0)]
)
def test_components_match_brute_force(
    spark, monkeypatch, block_shingles, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    result_df = find_near_duplicates(
        documents(spark, make_edge_case_rows()), TRIGRAM_SIMILARITY, block_shingles
    )
    assert collect_sorted_rows(result_df) == deduplicate_brute_force(
        make_edge_case_rows(), TRIGRAM_SIMILARITY
    )


def test_long_shared_passage_routes_only_viable_candidates_to_block_pairs(
    spark, monkeypatch
):
    def route_spy(unresolved_df, block_shingles):
        compared_ids.update(row.doc_id for row in unresolved_df.collect())
        return original_route(unresolved_df, block_shingles)

    compared_ids = set()
    original_route = near_duplicates._stray_routes
    monkeypatch.setattr(near_duplicates, "_stray_routes", route_spy)
    # With 170 shared shingles, a pair with 15 unique shingles each is exactly at the threshold; all others are below.
    suffix_lengths = [16, 25, 60] * 100 + [15] * 10
    rows = [
        (doc_id, f"{prose(-1, 172)} {prose(doc_id + 2, n_words)}")
        for doc_id, n_words in enumerate(suffix_lengths)
    ]
    result_df = find_near_duplicates(
        documents(spark, rows), TRIGRAM_SIMILARITY, block_shingles=3000
    )
    assert collect_sorted_rows(result_df) == deduplicate_brute_force(
        rows, TRIGRAM_SIMILARITY
    )
    assert {suffix_lengths[doc_id] for doc_id in compared_ids} == {15}


def test_sample_documents_match_brute_force(spark):
    rows = (
        queries.read_table(spark, SMALL, "documents").select("doc_id", "text").collect()
    )
    assert collect_sorted_rows(
        queries.minmax_near_dedup(spark, SMALL)
    ) == deduplicate_brute_force(rows, TRIGRAM_SIMILARITY)


def test_handles_edge_case_rows_and_id_with_multiple_texts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, prose(20)),
        (21, prose(20)),
        (21, prose(21)),
        (22, prose(21) + " more"),
    ]
    docs = documents(spark, rows)
    duplicate_of = {7: 6, 21: 20, 22: 20}
    expected = (
        (
            i,
            len(compute_shingles(text, 5)),
            duplicate_of.get(i, i),
            i not in duplicate_of,
        )
        for i, text in rows
    )
    assert collect_sorted_rows(find_near_duplicates(docs)) == sort_rows(expected)
    assert collect_sorted_rows(drop_near_duplicates(docs)) == sort_rows(
        {row for row in collect_sorted_rows(docs) if row[0] not in duplicate_of}
    )


def test_edge_case_duplicates_are_reported_once_with_small_blocks(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, prose(20)),
        (21, prose(20)),
        (21, prose(21)),
        (22, prose(21) + " more"),
    ]
    assert collect_sorted_rows(
        find_copies(documents(spark, rows), block_shingles=100)
    ) == sort_rows([(7, 6), (21, 20), (22, 20)])


@pytest.mark.parametrize(
    ("block_shingles", "max_broadcast_bytes"), [(400_000, 10**9), (300, 0)]
)
def test_incremental_update_matches_brute_force_and_skips_unchanged_components(
    spark, monkeypatch, block_shingles, max_broadcast_bytes
):
    def make_chain(first_id: int) -> dict:
        words = prose(first_id, 110).split()
        return {
            first_id + step: " ".join(words[5 * step : 100 + 5 * step])
            for step in range(3)
        }

    def link_spy(members_df, *args):
        compared_ids.update(row.doc_id for row in members_df.collect())
        return original_link(members_df, *args)

    # A chain's middle document is unchanged (11), deleted (21), inserted (31), or updated to a near-duplicate of
    # another chain's last document (41).
    texts = (
        make_chain(10)
        | make_chain(20)
        | make_chain(30)
        | make_chain(40)
        | make_chain(50)
        | {23: f"{make_chain(20)[20]} more"}
    )
    before = [row for row in texts.items() if row[0] != 31]
    after = [row for row in (texts | {41: f"{texts[52]} more"}).items() if row[0] != 21]
    previous_df = near_duplicates.track_components(
        documents(spark, before), similarity=TRIGRAM_SIMILARITY
    )

    compared_ids = set()
    original_link = near_duplicates._link_bucket_mates
    monkeypatch.setattr(near_duplicates, "_link_bucket_mates", link_spy)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    updated_df = near_duplicates.track_components(
        documents(spark, after), previous_df, TRIGRAM_SIMILARITY, block_shingles
    )
    expected = sort_rows(
        (doc_id, component_id)
        for doc_id, _, component_id, _ in deduplicate_brute_force(
            after, TRIGRAM_SIMILARITY
        )
    )
    assert collect_sorted_rows(updated_df.select("doc_id", "component_id")) == expected
    assert compared_ids and not compared_ids & {10, 11, 12}


def test_incremental_update_detects_change_for_id_with_multiple_texts(spark):
    rows = [
        (None, prose(1)),
        (1, None),
        (2, prose(2)),
        (3, prose(2)),
        (4, f"{prose(3)} more"),
    ]
    previous_df = near_duplicates.track_components(
        documents(spark, [*rows, *[(3, prose(3))] * 2])
    )
    updated_df = near_duplicates.track_components(
        documents(spark, [*rows, *[(3, prose(5))] * 2]), previous_df
    )
    unchanged = [(None, None), (1, 1), (2, 2), (3, 2)]
    assert collect_sorted_rows(
        previous_df.select("doc_id", "component_id")
    ) == sort_rows([*unchanged, (4, 2)])
    assert collect_sorted_rows(
        updated_df.select("doc_id", "component_id")
    ) == sort_rows([*unchanged, (4, 4)])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = random.Random(0).sample(range(100), 40)
    edges = [
        *itertools.pairwise(path),
        *((500, leaf) for leaf in range(200, 260)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    roots = compute_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        create_df(spark, "a bigint, b bigint", [*edges, (None, 5)])
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (node, root) for node, root in roots.items() if node != root
    )
