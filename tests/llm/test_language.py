import itertools

import numpy as np
import pytest
from pyspark.sql.functions import lit

from headworks.llm import queries
from headworks.llm.arrays import lengths_to_offsets
from headworks.llm.crf import forward_backward
from headworks.llm.language import (
    fit_language_model,
    identify_languages,
    language_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
)
from tests.support import SMALL, create_df

# Synthetic languages. The first two share half of their letters, and both contain the word "taxi".
ALPHABETS = {
    "north": "etaonisrhldcumwp",
    "south": "etaonisrkzvjbgfy",
    "east": "абвгдеклмнопрсту",
}


def generate_language_sample(language: str, seed: int, n_words: int = 60) -> str:
    return prose(seed, n_words, ALPHABETS[language])


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (f"taxi {generate_language_sample(language, seed)}", language)
        for language in ("north", "south")
        for seed in range(60)
    ]
    rows += [
        (generate_language_sample("east", 1), "east"),
        (None, "ghost"),
        ("123", "ghost"),
        (generate_language_sample("east", 2), None),
    ]
    return create_df(spark, "text string, lang string", rows).withColumn(
        "count", lit("extra")
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets([2, 0, 5, 1, 5, 3])
    scores = rng.normal(0, 3, (offsets[-1], 3))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for indices in (
        np.arange(start, stop)
        for start, stop in itertools.pairwise(offsets)
        if stop > start
    ):
        paths = np.array(list(itertools.product(range(3), repeat=len(indices))))
        weights = np.exp(
            scores[indices, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[indices, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(scores, offsets, transitions), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


def test_detects_language_switches_within_a_document(spark, model):
    languages = ["north", "east", "south", "north"]
    parts = [
        (language, generate_language_sample(language, 500 + i, 7))
        for i, language in enumerate(languages)
    ]
    text = "🚰 " + ", ".join(part for _, part in parts).upper()
    spans = language_spans(
        documents(spark, [(1, text), (2, None), (3, "42")]), model
    ).collect()
    assert [(span.lang, text[span.start : span.end].lower()) for span in spans] == parts


def test_context_disambiguates_word_shared_by_two_languages(spark, model):
    texts = [
        f"{generate_language_sample(language, 700, 3)} taxi {generate_language_sample(language, 701, 3)}"
        for language in ("north", "south")
    ]
    assert collect_sorted_rows(
        language_spans(documents(spark, enumerate(texts)), model).select(
            "doc_id", "lang"
        )
    ) == [
        (0, "north"),
        (1, "south"),
    ]
    assert (model.crf.transitions.argmax(axis=1) == np.arange(3)).all()


def test_edge_case_rows_get_known_language_or_undetermined(spark, model):
    assert model.languages == ["east", "north", "south"]
    rows = [*EDGE_CASE_ROWS, (12, "\N{COMBINING ACUTE ACCENT}")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    has_letter = ((doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in rows)
    assert sort_rows(
        (row.doc_id, row.lang_pred != "und") for row in predictions
    ) == sort_rows(has_letter)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
        for row in predictions
    )
    assert {row.lang_pred for row in predictions if row.doc_id in (6, 7, 2**62)} == {
        "north"
    }


def test_fit_is_independent_of_partitioning(labelled, model):
    assert (
        fit_language_model(labelled.repartition(3)).crf.weights == model.crf.weights
    ).all()


def test_empty_training_set_predicts_undetermined(spark, labelled):
    model = fit_language_model(labelled.limit(0))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "some words")]), model)
    ) == [(1, "und", 0)]
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, None)]), model)
    ) == [(1, "und", 0)]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark):
    joined_df = queries.crf_language_id(spark, SMALL).join(
        queries.read_table(spark, SMALL, "documents"), "doc_id"
    )
    held_out = joined_df.where("held_out").select("lang", "lang_pred").toPandas()
    assert (
        250 < len(held_out) < 420
        and (held_out.lang == held_out.lang_pred).mean() > 0.98
    )
