"""Tests for the corpus pipeline, using synthetic documents that each target one stage."""

from uuid import uuid4

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from headworks import session
from headworks.llm import near_duplicates
from headworks.session import materialize
from headworks.sources.files import Location
from headworks.sources.store import Store
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_ROWS,
    documents,
    encode_with_reference_tokenizer,
    prose,
    unpack_token_ids,
)

COPYRIGHT_NOTICE = "Copyright {} by the water board, all rights reserved."
CLEAN_DOCS = [(100 + seed, prose(100 + seed)) for seed in range(40)]
DOCS_WITH_NOTICE = [
    (200 + seed, f"{prose(200 + seed)}\n{COPYRIGHT_NOTICE.format(2000 + seed)}")
    for seed in range(6)
]
MENU_DOC = (300, prose(300).replace(" ", " | "))
EXCLAMATION_DOCS = [
    (400 + seed, prose(400 + seed).replace(" ", "!!! ")) for seed in range(5)
]
NEAR_DUPLICATE_DOC = (500, prose(100) + " again")


@pytest.fixture(scope="module")
def input_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *CLEAN_DOCS,
            *DOCS_WITH_NOTICE,
            MENU_DOC,
            *EXCLAMATION_DOCS,
            NEAR_DUPLICATE_DOC,
        ],
    )
    input_df = docs.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text").cast("long")}
    )
    input_df.write.parquet(str(corpus_dir / "documents.parquet"))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def tables(spark, input_dir, tmp_path_factory) -> list:
    """Run the pipeline and return the input table followed by each stage's output table."""
    store = Store(spark, str(tmp_path_factory.mktemp("stages")))
    corpus_pipeline.run(spark, input_dir, store.root.path)
    stage_outputs = (
        store.read_table(f"corpus_{name}") for name, _ in corpus_pipeline.STAGES
    )
    return [spark.read.parquet(f"{input_dir}/documents.parquet"), *stage_outputs]


def test_stages_drop_expected_documents_and_preserve_schema(tables):
    ids = [{row.doc_id for row in table.select("doc_id").collect()} for table in tables]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped_ids == [
        {1, 2, 3, 4, 5, -9, 11, 300},
        set(dict(EXCLAMATION_DOCS)),
        set(),
        {7, 500},
        set(),
    ]
    assert all(table.dtypes == tables[0].dtypes for table in tables[1:-1])


def test_packs_stripped_text_of_each_retained_document_once(tables):
    stripped = [(doc_id, prose(doc_id)) for doc_id, _ in DOCS_WITH_NOTICE[1:]]
    retained = dict(
        [
            *CLEAN_DOCS,
            DOCS_WITH_NOTICE[0],
            *stripped,
            (6, prose(6)),
            (None, prose(8)),
            EDGE_CASE_ROWS[-2],
        ]
    )
    assert {row.doc_id: row.n_chars for row in tables[-2].collect()} == {
        i: len(text) for i, text in retained.items()
    }
    packed = {doc_id: [] for doc_id in retained}
    for segment in tables[-1].orderBy("start").collect():
        packed[segment.doc_id] += unpack_token_ids(segment.ids)
    assert packed == {
        doc_id: encode_with_reference_tokenizer(BYTE_BPE, text) + [0]
        for doc_id, text in retained.items()
    }


def test_line_dedup_exempts_only_duplicates_that_near_dedup_drops(spark):
    def make_line(seed: int, n_words: int) -> str:
        return " ".join(prose(seed, n_words).split())

    # Equal-length documents with 60% overlap, plus near-duplicates of the first two.
    rows = {seed: f"{make_line(100, 100)}\n{make_line(seed, 60)}" for seed in range(8)}
    rows |= {10: f"{rows[0]} again", 11: f"{rows[1]} again"}
    expected = {seed: make_line(seed, 60) for seed in range(8)} | {0: rows[0]}
    # Documents that stop being near-duplicates once the notice they share with an earlier document is removed.
    notice = make_line(101, 600)
    passage = make_line(102, 60)
    rows |= {20: f"{notice}\n{make_line(20, 400)}"}
    rows |= {
        seed: f"{notice}\n{passage}\n{make_line(seed, 30)}" for seed in range(21, 27)
    }
    expected |= {seed: make_line(seed, 30) for seed in range(22, 27)} | {
        20: rows[20],
        21: f"{passage}\n{make_line(21, 30)}",
    }

    stripped_df = materialize(
        corpus_pipeline.line_dedup(spark, documents(spark, rows.items()), "")
    )
    assert (
        dict(
            corpus_pipeline.near_dedup(spark, stripped_df, "")
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )


def test_confirmed_component_is_not_recompared_when_another_splits(spark, monkeypatch):
    def make_line(seed: int, n_words: int) -> str:
        return " ".join(prose(seed, n_words).split())

    def link_spy(members_df, *args):
        ids_per_call.append({row.doc_id for row in members_df.collect()})
        return original_link(members_df, *args)

    ids_per_call = []
    original_link = near_duplicates._link_bucket_mates
    monkeypatch.setattr(near_duplicates, "_link_bucket_mates", link_spy)
    # Each pair shares a line with the first document. Only the first pair is still similar after it is removed.
    passage = make_line(100, 60)
    notice = make_line(101, 600)
    bodies = {
        1: make_line(1, 200),
        2: f"{make_line(1, 200)} again",
        3: make_line(3, 30),
        4: make_line(4, 30),
    }
    first_doc = {0: f"{passage}\n{notice}\n{make_line(0, 400)}"}
    rows = first_doc | {
        doc_id: f"{passage if doc_id < 3 else notice}\n{text}"
        for doc_id, text in bodies.items()
    }

    stripped_df = corpus_pipeline.line_dedup(spark, documents(spark, rows.items()), "")
    assert dict(stripped_df.select("doc_id", "text").collect()) == first_doc | bodies
    assert [{1, 2} <= compared_ids for compared_ids in ids_per_call] == [
        True,
        True,
        False,
    ]


@pytest.mark.parametrize(
    ("stage", "rows_left", "tables_left"), [("line_dedup", 7, 9), ("near_dedup", 6, 1)]
)
def test_duplicate_detection_cleans_up_intermediate_tables(
    spark, monkeypatch, tmp_path, stage, rows_left, tables_left
):
    docs = documents(
        spark, [*DOCS_WITH_NOTICE, (500, f"again {DOCS_WITH_NOTICE[1][1]}")]
    )
    monkeypatch.setattr(
        session,
        "fresh_shared_folder",
        lambda *_: Location(spark, str(tmp_path / uuid4().hex)),
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
    assert len(list(tmp_path.iterdir())) <= tables_left
    assert len(result_df.collect()) == rows_left


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    [
        ("quality_rules", 0),
        ("quality_classifier", 0),
        ("line_dedup", 4),
        ("near_dedup", 3),
        ("packing", 4),
    ],
)
def test_stage_handles_blank_text_and_empty_input(spark, stage, rows_left):
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    assert (
        len(
            run_stage(
                spark, documents(spark, [(1, None), (2, ""), (2, ""), (None, " ")]), ""
            ).collect()
        )
        == rows_left
    )
    assert run_stage(spark, documents(spark, []), "").collect() == []
