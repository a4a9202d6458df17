import json
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from headworks.llm import tokens
from headworks.llm.tasks import batch_udf, bounded_slices
from tests.llm.corpus import (
    BYTE_BPE,
    edge_case_texts,
    library,
    encode_with_reference_tokenizer,
    prose,
)

TOKENIZER_JSON = library(BYTE_BPE).to_str()


def encode(texts, tokenizer_json=TOKENIZER_JSON, end_id=None):
    ids, offsets = tokens.library_encoder(tokenizer_json)(
        pa.array(texts, pa.string()), end_id
    )
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.none() | edge_case_texts, min_size=1, max_size=4))
def test_fragment_encoding_matches_full_text_encoding(texts):
    assert encode(texts, end_id=7) == [
        encode_with_reference_tokenizer(BYTE_BPE, text) + [7] for text in texts
    ]


def test_encoding_matches_reference_tokenizer_for_all_unicode_letters():
    text = "".join(
        f" a{letter}s"
        for letter in map(chr, range(sys.maxunicode + 1))
        if letter.isalpha()
    )
    assert encode([text]) == [encode_with_reference_tokenizer(BYTE_BPE, text)]


def test_fragment_cache_eviction_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_FRAGMENTS", 10)
    for seed in (1, 2, 1):
        assert encode([prose(seed)]) == [
            encode_with_reference_tokenizer(BYTE_BPE, prose(seed))
        ]


def test_other_tokenizers_fall_back_to_full_text_without_truncation():
    spec = json.loads(TOKENIZER_JSON)
    spec["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(spec))
    expected = tokenizer.encode(prose(3)).ids
    tokenizer.enable_truncation(5)
    assert encode([prose(3)], tokenizer.to_str()) == [expected]


def test_bounded_slices_cover_all_rows_and_isolate_oversized_rows():
    texts = pa.array(["ab", None, "x" * 100, "cd", ""])
    assert [texts[rows].to_pylist() for rows in bounded_slices(texts, 10)] == [
        ["ab", None],
        ["x" * 100],
        ["cd", ""],
    ]


def test_workers_release_cached_tokenizer_after_stage(spark):
    tokenizer = spark.sparkContext.broadcast(TOKENIZER_JSON)

    def count_cached(texts):
        return pa.array([tokens.library_encoder.cache_info().currsize] * len(texts))

    def load_and_count(texts):
        tokens.library_encoder(tokenizer.value)
        return count_cached(texts)

    for compute, n_tasks, expected_size in (
        (load_and_count, 2, 1),
        (count_cached, 40, 0),
    ):
        texts = spark.range(n_tasks, numPartitions=n_tasks).selectExpr(
            "string(id) AS text"
        )
        assert {
            row[0]
            for row in texts.select(batch_udf(spark, compute, "long")("text")).collect()
        } == {expected_size}


def test_fragment_cache_has_low_memory_overhead():
    def encode_as_bytes(texts):
        return [tokens.pack_ids(text.encode()[:2]) for text in texts]

    encoder = tokens.CorpusEncoder(json.loads(TOKENIZER_JSON), encode_as_bytes)
    texts = pa.array([" ".join(map(str, range(50_000)))])
    encoder(pa.array(["warm up"]))
    tracemalloc.start()
    baseline_bytes = pa.total_allocated_bytes()
    encoder(texts)
    retained_bytes = (
        tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - baseline_bytes
    )
    tracemalloc.stop()
    assert retained_bytes < 50 * 50_000
