import random
import re

import pytest
from pyspark.sql.functions import col, xxhash64

from headworks.llm.winnowing import (
    CHARACTERS,
    Winnowing,
    format_fingerprint,
    compute_document_fingerprints,
    jaccard_similarity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import evaluate_expression, create_df, get_executed_plan


def collect_fingerprints(spark, texts, winnowing=Winnowing()) -> list[list[tuple]]:
    fingerprints = evaluate_expression(
        spark, winnowing.fingerprint(col("text")), "text string", texts
    )
    return [list(map(tuple, entries)) for entries in fingerprints]


def compute_reference_hashes(unit_hashes: list[int], k: int) -> list[int]:
    """Return each k-gram's signed 64-bit hash, computed directly rather than with a rolling update."""
    hashes = []
    for start in range(len(unit_hashes) - k + 1):
        value = 0
        for unit_hash in unit_hashes[start : start + k]:
            value = ((value << 1 | value >> 63) ^ unit_hash) % 2**64
        hashes.append(value - (value >> 63 << 64))
    return hashes


@pytest.mark.parametrize(("k", "window"), [(1, 1), (2, 5), (4, 8)])
def test_selects_rightmost_minimum_hash_per_window(spark, k, window):
    rng = random.Random(k)
    texts = [
        " ".join(rng.choices("abc"[: 1 + size % 3], k=size)) for size in range(k, 70)
    ]
    word_hashes = dict(
        zip(
            "abc",
            evaluate_expression(spark, xxhash64(col("text")), "text string", "abc"),
        )
    )
    for text, actual in zip(
        texts, collect_fingerprints(spark, texts, Winnowing(k, window))
    ):
        hashes = compute_reference_hashes(
            [word_hashes[word] for word in text.split()], k
        )
        windows = (
            range(len(hashes))[start : start + window]
            for start in range(max(len(hashes) - window + 1, 1))
        )
        selected = {
            min(reversed(positions), key=hashes.__getitem__) for positions in windows
        }
        assert actual == [(position, hashes[position]) for position in sorted(selected)]


def test_locates_shared_passages_at_guarantee_threshold_but_not_below_k(spark):
    def embed_passage(seed: int, offset: int, length: int) -> str:
        return f"{prose(seed + 1000 * offset, offset)} {prose(-seed, length)} {prose(seed + 2000 * offset + 1, 30)}"

    for length, should_match in ((4 + 8 - 1, True), (4 - 1, False)):
        left_batch, right_batch = (
            collect_fingerprints(
                spark, [embed_passage(seed, offset, length) for seed in range(1, 100)]
            )
            for offset in (13, 20)
        )
        for left, right in zip(left_batch, right_batch):
            shifts = {
                right_pos - left_pos
                for left_pos, left_hash in left
                for right_pos, right_hash in right
                if left_hash == right_hash
            }
            assert shifts == ({20 - 13} if should_match else set())


def test_fingerprint_ignores_case_punctuation_and_whitespace(spark):
    plain, noisy = collect_fingerprints(
        spark, [prose(1), prose(1).upper().replace(" ", " ,\t")]
    )
    assert plain == noisy
    plain, unspaced = collect_fingerprints(
        spark, [prose(1), prose(1).replace(" ", "")], Winnowing(20, 30, CHARACTERS)
    )
    assert plain == unspaced


def test_scripts_without_spaces_are_hashed_by_character(spark):
    text = "".join(map(chr, range(0x4E00, 0x4E40)))
    full_hashes, suffix_hashes = (
        {value for _, value in entries}
        for entries in collect_fingerprints(spark, [text, text[5:]])
    )
    assert len(full_hashes & suffix_hashes) > 3


def test_jaccard_similarity_and_fingerprint_formatting(spark):
    pairs = [
        (prose(1), prose(1)),
        (prose(1), prose(2)),
        (None, " "),
        ("", "a"),
        ("??", "!!"),
    ]
    pairs.append((prose(1, 800), prose(1, 400)))
    left, right = (Winnowing().fingerprint(col(name)) for name in "ab")
    actual = (
        create_df(spark, "a string, b string", pairs)
        .select(jaccard_similarity(left, right), format_fingerprint(left))
        .collect()
    )
    assert [row[0] for row in actual] == [1, 0, 1, 0, 0, pytest.approx(0.5, abs=0.1)]
    assert (
        re.fullmatch(r"\d+:[0-9A-F]+( \d+:[0-9A-F]+)+", actual[0][1])
        and actual[2][1] == ""
    )


def test_edge_case_rows_are_fingerprinted_in_jvm_without_shuffle(spark):
    result = compute_document_fingerprints(documents(spark, EDGE_CASE_ROWS).coalesce(2))
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))
    rows = result.collect()
    assert [(row.doc_id, bool(row.fingerprint)) for row in rows] == [
        (i, bool(t and t.strip())) for i, t in EDGE_CASE_ROWS
    ]
    by_id = dict(rows)
    assert by_id[6] == by_id[7] and by_id[2**62][-1].position >= 60_000 - 11
    assert compute_document_fingerprints(documents(spark, [])).collect() == []
