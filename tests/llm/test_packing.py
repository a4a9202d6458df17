import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from headworks.llm.packing import (
    HilbertCurve,
    assemble_sequences,
    hilbert_keys,
    pack_documents,
)
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    encode_with_reference_tokenizer,
    prose,
    collect_sorted_rows,
    unpack_token_ids,
)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_hilbert_order_clusters_documents_by_topic():
    topics = [prose(seed, 30).split() for seed in range(8)]
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(topics[i % 8], k=rng.randint(200, 900)))
        for i in range(800)
    ]
    ordered_topic_ids = np.argsort(HilbertCurve().keys(pa.array(texts))) % 8
    assert (ordered_topic_ids[1:] == ordered_topic_ids[:-1]).mean() > 0.85


def test_edge_case_rows_are_fully_packed_without_gaps_in_hilbert_order(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    segments = (
        pack_documents(documents(spark, EDGE_CASE_ROWS), BYTE_BPE, 256)
        .orderBy("sequence_id", "offset")
        .collect()
    )

    position, reconstructed = 0, []
    for segment in segments:
        assert (
            divmod(position, 256) == (segment.sequence_id, segment.offset)
            and 0 < segment.length <= 256 - segment.offset
        )
        if segment.start == 0:
            reconstructed.append((segment.doc_id, segment.doc_tokens, []))
        assert (
            reconstructed[-1][0] == segment.doc_id
            and len(reconstructed[-1][2]) == segment.start
        )
        reconstructed[-1][2].extend(unpack_token_ids(segment.ids))
        position += segment.length
    expected = (
        (doc_id, encode_with_reference_tokenizer(BYTE_BPE, text) + [0])
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert sort_rows(reconstructed) == sort_rows(
        (doc_id, len(ids), ids) for doc_id, ids in expected
    )
    assert [segment.curve_key for segment in segments] == sorted(
        segment.curve_key for segment in segments
    )


def test_packing_order_of_duplicates_is_independent_of_partitioning(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = documents(spark, [(doc_id, prose(doc_id % 3, 9)) for doc_id in range(60)])
    results = []
    for n_partitions in (1, 5):
        configure("spark.sql.shuffle.partitions", n_partitions)
        results.append(
            collect_sorted_rows(
                pack_documents(docs.repartition(n_partitions), BYTE_BPE, 64)
            )
        )
    assert results[0] == results[1]


def test_only_the_last_sequence_is_padded(spark):
    segments_df = pack_documents(
        documents(spark, [(1, "a b"), (2, "a b")]), BYTE_BPE, 4, end_id=9
    )
    a, b = encode_with_reference_tokenizer(BYTE_BPE, "a b")
    sequences = (
        assemble_sequences(segments_df, 4, pad_id=300).orderBy("sequence_id").collect()
    )
    assert [(*row[:4], unpack_token_ids(row.ids)) for row in sequences] == [
        (0, 4, [1, 2], [0, 3], [a, b, 9, a]),
        (1, 2, [2], [0], [b, 9, 300, 300]),
    ]


def test_empty_input_returns_no_segments(spark):
    assert pack_documents(documents(spark, []), BYTE_BPE).collect() == []
