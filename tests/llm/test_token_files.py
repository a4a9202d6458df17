import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headworks.llm import pfor
from headworks.llm.arrays import lengths_to_offsets
from headworks.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_ROWS,
    documents,
    encode_with_reference_tokenizer,
    prose,
    unpack_token_ids,
)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2**32 - 1) | st.sampled_from([0, 2**32 - 1]),
            st.integers(1, 150),
        ),
        min_size=1,
    ),
    st.sampled_from([0, 50, 90, 100]),
)
def test_pfor_round_trips_arbitrary_ids(runs, percentile):
    ids = np.repeat(*zip(*runs)).astype(np.uint32)
    data, sizes = pfor.encode_blocks(ids, percentile)
    assert (
        pfor.decode_blocks(data, lengths_to_offsets(sizes)[:-1])[: len(ids)].tolist()
        == ids.tolist()
    )


def test_pfor_stores_outliers_as_exceptions_without_increasing_bit_width():
    ids = (1000 + np.arange(128) % 8).astype(np.uint32)
    ids[[5, 77]] = 1000 + (300 << 3), 1000 + (2 << 3)
    data, _ = pfor.encode_blocks(ids, 90)
    assert data[:7].view(pfor.HEADER)[0].tolist() == (1000, 3, 2, 2)
    assert data[7 + 3 * 16 :].tolist() == [5, 77, 300 % 256, 1, 2, 0]
    assert len(pfor.encode_blocks(ids, 100)[0]) == 7 + 12 * 16


def test_edge_case_rows_round_trip_in_doc_id_order(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    output_dir = tmp_path / "with space"
    manifest = write_token_files(
        documents(spark, EDGE_CASE_ROWS), str(output_dir), BYTE_BPE
    ).collect()
    assert len(manifest) > 2 and all(
        (output_dir / row.file).stat().st_size == row.n_bytes for row in manifest
    )
    (output_dir / "tokens-000000-0000-lost.pfor").write_text(
        "the remains of a lost task, made up for the test"
    )

    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(i for i, _ in EDGE_CASE_ROWS if i is not None),
    ]
    assert [row.start for row in actual] == lengths_to_offsets(
        [row.n_tokens for row in actual]
    )[:-1].tolist()
    expected = (
        (doc_id, encode_with_reference_tokenizer(BYTE_BPE, text) + [0])
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert sorted(
        ((row.doc_id, unpack_token_ids(row.ids)) for row in actual), key=repr
    ) == sorted(expected, key=repr)


def test_token_files_roll_over_and_support_range_reads(spark, configure, tmp_path):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    docs = documents(spark, [(doc_id, prose(doc_id)) for doc_id in range(12)])
    manifest = (
        write_token_files(docs, str(tmp_path), BYTE_BPE, ids_per_file=1000)
        .orderBy("start")
        .collect()
    )
    expected_ids = [
        token
        for doc_id in range(12)
        for token in encode_with_reference_tokenizer(BYTE_BPE, prose(doc_id)) + [0]
    ]
    assert len(manifest) > 2 and sum(row.n_tokens for row in manifest) == len(
        expected_ids
    )
    for row in manifest:
        token_file = TokenFile(pa.BufferReader((tmp_path / row.file).read_bytes()))
        for start, stop in ((0, 1), (127, 129), (128, 256), (300, row.n_tokens)):
            assert (
                token_file.ids(start, stop).tolist()
                == expected_ids[row.start + start : row.start + stop]
            )
        with pytest.raises(IndexError):
            token_file.ids(0, row.n_tokens + 1)
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader((tmp_path / manifest[0].file).read_bytes()[:-3]))


def test_empty_table_writes_no_token_files_and_overwrite_is_rejected(spark, tmp_path):
    assert (
        write_token_files(documents(spark, []), str(tmp_path), BYTE_BPE).collect() == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "text")]), str(tmp_path), BYTE_BPE)
    assert not list(tmp_path.glob("*.pfor"))
