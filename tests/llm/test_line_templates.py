"""Tests for boilerplate line detection and removal. All names, addresses and notices are synthetic."""

import random

import pytest

from headworks.llm.line_templates import TemplateTree, find_boilerplate
from headworks.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
)

AUTHOR_NAMES = ["Ada", "Ada", "Ada", "Ada", "Ada", "Bo", "Cy", "Di"]


def make_boilerplate_lines(page_index: int) -> list[str]:
    return [
        "All  rights\treserved." if page_index % 2 else " All rights reserved.\r",
        f"Posted by {AUTHOR_NAMES[page_index]} on 2024-03-0{page_index} in the water forum",
        f"{page_index} replies, write to user{page_index}@mail.example",
        " ".join(prose(99, 70).split()),
    ]


def make_content_lines(page_index: int) -> list[str]:
    """Return lines to preserve: they share only a prefix, hold data, recur too rarely, or repeat in one document."""
    rare_lines = ["Seen in only four texts."] if page_index < 4 else []
    return [
        f"Posted by {prose(page_index, 7)}",
        "",
        f"total {page_index} {page_index}.5 17",
        *rare_lines,
        *[prose(page_index + 50, 3)] * 6,
    ]


def make_page(page_index: int) -> str:
    first, second, *rest = make_boilerplate_lines(page_index)
    return "\n".join(
        [
            first,
            make_content_lines(page_index)[0],
            second,
            *make_content_lines(page_index)[1:],
            *rest,
        ]
    )


ROWS = [(100 + i, make_page(i)) for i in range(8)]
DUPLICATE_ROWS = [(200 + i, prose(77)) for i in range(9)]
BOILERPLATE_ONLY_ROWS = [(300, "All rights reserved."), (300, "All rights reserved.")]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, ROWS + DUPLICATE_ROWS + BOILERPLATE_ONLY_ROWS + EDGE_CASE_ROWS
    )


@pytest.fixture(scope="module")
def boilerplate(docs):
    return find_boilerplate(docs)


def test_variable_fields_become_wildcards(boilerplate):
    assert {
        row.template: row.n_documents for row in boilerplate.templates().collect()
    } == {
        "All rights reserved.": 9,
        "Posted by <*> on <*> in the water forum": 8,
        "<*> replies, write to <*>": 8,
        make_boilerplate_lines(0)[3]: 8,
    }


def test_removes_boilerplate_and_preserves_other_lines(boilerplate):
    stripped = [(100 + i, "\n".join(make_content_lines(i)), 4) for i in range(8)] + [
        (300, "", 1)
    ] * 2
    assert collect_sorted_rows(boilerplate.report()) == sort_rows(
        stripped + [(*row, 0) for row in DUPLICATE_ROWS + EDGE_CASE_ROWS]
    )


def test_keep_first_preserves_first_document_and_drops_emptied_documents(
    docs, boilerplate
):
    stripped_df = boilerplate.strip_documents(keep_first=True)
    assert stripped_df.columns == docs.columns and {
        row[2:] for row in stripped_df.collect()
    } == {docs.first()[2:]}
    other_rows = [(100 + i, "\n".join(make_content_lines(i))) for i in range(1, 8)]
    assert collect_sorted_rows(stripped_df.select("doc_id", "text")) == sort_rows(
        [ROWS[0], *other_rows, *DUPLICATE_ROWS, *EDGE_CASE_ROWS]
    )


def test_near_duplicates_can_be_exempted_and_exact_duplicates_get_same_result(spark):
    notice = "\nAll rights reserved."
    words = prose(77).split(" ")
    edited_texts = [
        " ".join([*words[:i], "edited", *words[i + 1 :]]) for i in range(10)
    ]
    texts = [prose(1), *edited_texts, *map(prose, range(1, 9))]
    boilerplate = find_boilerplate(
        documents(spark, [(i, text + notice) for i, text in enumerate(texts)])
    )
    assert boilerplate.report().where("text = ''").count() > 5
    expected = (
        (i, text + notice, 0) if text == prose(1) else (i, text, 1)
        for i, text in enumerate(texts)
    )
    assert collect_sorted_rows(
        boilerplate.sparing_copies().report(keep_first=True)
    ) == sort_rows(expected)


def test_long_passage_in_dissimilar_documents_is_not_exempted(spark):
    rows = [(seed, prose(seed, 10 * seed)) for seed in range(1, 10)]
    docs = documents(
        spark, [(doc_id, f"{text}\n{prose(0, 100)}") for doc_id, text in rows]
    )
    assert (
        collect_sorted_rows(
            find_boilerplate(docs).sparing_copies().report().drop("n_dropped_lines")
        )
        == rows
    )


def test_long_line_in_two_or_more_distinct_texts_is_boilerplate(spark):
    def make_line(seed: int, n_words: int) -> str:
        return " ".join(prose(seed, n_words).split())

    passage_counts = {
        make_line(102, 51): 2,
        make_line(103, 150): 3,
        make_line(104, 60): 4,
    }
    removed_lines = [
        passage for passage, count in passage_counts.items() for _ in range(count)
    ]
    # Lines that are too short, similar but not identical, or repeated only within one document.
    retained_lines = [
        *[make_line(105, 50)] * 4,
        f"{make_line(106, 60)} one",
        f"{make_line(106, 60)} other",
        "\n".join([make_line(107, 60)] * 2),
    ]
    rows = [
        (seed, f"{prose(seed)}\n{line}")
        for seed, line in enumerate(removed_lines + retained_lines)
    ]
    rows += [(50, make_line(108, 60)), (51, make_line(108, 60))]
    result = find_boilerplate(documents(spark, rows))
    expected = (
        (seed, prose(seed), 1) if seed < len(removed_lines) else (seed, text, 0)
        for seed, text in rows
    )
    assert collect_sorted_rows(result.report()) == sort_rows(expected)
    assert {
        row.template: row.n_documents for row in result.templates().collect()
    } == passage_counts


def test_long_line_is_preserved_when_only_one_non_duplicate_contains_it(spark):
    article, passage = (
        " ".join(prose(seed, n_words).split()) for seed, n_words in ((1, 900), (2, 60))
    )
    rows = [(1, article), (2, f"{article}\n{passage}"), (3, f"{prose(3)}\n{passage}")]
    result = find_boilerplate(documents(spark, rows)).sparing_copies()
    assert collect_sorted_rows(result.report(keep_first=True)) == [
        (*row, 0) for row in rows
    ]


def test_skewed_leaf_with_two_templates_is_salted_and_fully_stripped(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(0)
    templates = [
        "Written by {} for the morning paper",
        "Written by our own reporter in {}",
    ]
    lines = [
        (f"Written by {prose(seed, 5)}", rng.choice(templates).format(prose(-seed, 1)))
        for seed in range(1500)
    ]
    ids = [None, *range(1499)]
    docs = documents(spark, zip(ids, map("\n".join, lines))).repartition(4)
    report_df = find_boilerplate(docs, TemplateTree(min_documents=20)).report()
    assert collect_sorted_rows(report_df) == sort_rows(
        (doc_id, content, 1) for doc_id, (content, _) in zip(ids, lines)
    )


def test_empty_input_returns_no_rows(spark):
    result = find_boilerplate(documents(spark, []))
    assert (
        result.report().collect()
        == result.strip_documents().collect()
        == result.templates().collect()
        == []
    )
