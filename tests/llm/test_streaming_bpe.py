import json
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, models, pre_tokenizers

from headworks.llm import streaming_bpe as bpe
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_ROWS,
    WORD_BPE,
    edge_case_texts,
    documents,
    sort_rows,
    library,
    encode_with_reference_tokenizer,
    prose,
    unpack_token_ids,
)

parametrize_vocabularies = pytest.mark.parametrize(
    "path", [WORD_BPE, BYTE_BPE], ids=["words", "bytes"]
)


@cache
def vocabulary(path: str) -> bpe.Vocabulary:
    return bpe.Vocabulary(library(path).to_str())


@cache
def decoder(path: str, readable: bool = False) -> bpe.StreamDecoder:
    return bpe.StreamDecoder(library(path).to_str(), readable)


def feed_in_chunks(codec, data, chunk_size: int) -> list:
    outputs = [
        codec.feed(data[start : start + chunk_size])
        for start in range(0, len(data), chunk_size)
    ]
    return [
        item
        for output in (*outputs, codec.feed(data[:0], final=True))
        for item in output
    ]


@parametrize_vocabularies
@settings(max_examples=500, deadline=None)
@given(edge_case_texts, st.sampled_from([1, 2, 5, 1000]))
def test_chunked_encoding_matches_reference_tokenizer(path, text, chunk_size):
    assert feed_in_chunks(
        bpe.StreamEncoder(vocabulary(path)), text, chunk_size
    ) == encode_with_reference_tokenizer(path, text)


@parametrize_vocabularies
@pytest.mark.parametrize(
    "unit", ["a", "ab", "-", "='", " ", "\n", "7", "水", re.sub(r"\W", "", prose(1))]
)
def test_encoder_buffer_stays_bounded_for_very_long_words(path, unit):
    text = (unit * 6000)[:6000]
    encoder = bpe.StreamEncoder(vocabulary(path))
    ids = []
    for start in range(0, len(text), 97):
        ids += encoder.feed(text[start : start + 97])
        assert encoder.held_back < 2 * vocabulary(path).lookahead + 32
    assert ids + encoder.feed("", final=True) == encode_with_reference_tokenizer(
        path, text
    )


def test_lookahead_bound_is_longest_backward_merge_chain():
    assert bpe.compute_lookahead_bound([]) == 0
    assert (
        bpe.compute_lookahead_bound([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")])
        == 1
    )
    assert (
        bpe.compute_lookahead_bound([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")])
        == 4
    )
    with pytest.raises(ValueError, match="later merge"):
        bpe.compute_lookahead_bound([("ab", "c"), ("a", "b")])


@pytest.mark.parametrize("seed", range(30))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    symbols = list("abc")
    merges = []
    while len(merges) < 12:
        if "".join(pair := tuple(rng.choices(symbols[:7], k=2))) not in symbols:
            merges.append(pair)
            symbols.append("".join(pair))
    tokenizer = Tokenizer(
        models.BPE(
            {symbol: token_id for token_id, symbol in enumerate(symbols)}, merges
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    word = "".join(rng.choices(symbols, k=300))
    assert (
        feed_in_chunks(bpe.StreamEncoder(bpe.Vocabulary(tokenizer.to_str())), word, 1)
        == tokenizer.encode(word).ids
    )


@parametrize_vocabularies
@settings(deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(49_400, 50_300)), st.integers(1, 4))
def test_chunked_decoding_matches_reference_tokenizer(path, ids, chunk_size):
    assert "".join(feed_in_chunks(decoder(path), ids, chunk_size)) == library(
        path
    ).decode(ids, skip_special_tokens=False)


def test_decoder_buffers_multibyte_characters_until_complete():
    assert [
        decoder(BYTE_BPE).feed([token])
        for token in encode_with_reference_tokenizer(BYTE_BPE, "🚰")
    ] == ["", "", "🚰"]
    assert (
        decoder(WORD_BPE, readable=True).decode(
            encode_with_reference_tokenizer(WORD_BPE, "Süße  水道!")
        )
        == "süße 水道 ! "
    )


def test_rejects_non_streamable_tokenizer():
    spec = json.loads(library(BYTE_BPE).to_str())
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(json.dumps({**spec, "pre_tokenizer": {"type": "Whitespace"}}))


def test_edge_case_rows_round_trip(spark):
    encoded = bpe.encode_documents(
        documents(spark, EDGE_CASE_ROWS), WORD_BPE
    ).withColumn("text", lit("extra"))
    actual = (
        (*row[:2], unpack_token_ids(row.ids), row.text)
        for row in bpe.decode_documents(encoded, WORD_BPE).collect()
    )
    expected = (
        (doc_id, encode_with_reference_tokenizer(WORD_BPE, text))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert sort_rows(actual) == sort_rows(
        (i, len(ids), ids, library(WORD_BPE).decode(ids, False)) for i, ids in expected
    )


def test_handles_empty_table_and_null_ids(spark):
    assert (
        bpe.decode_documents(
            bpe.encode_documents(documents(spark, []), WORD_BPE), WORD_BPE
        ).collect()
        == []
    )
    assert (
        bpe.decode_documents(spark.sql("SELECT binary(NULL) AS ids"), WORD_BPE)
        .first()
        .text
        == ""
    )
