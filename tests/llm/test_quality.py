"""Tests for text metrics, the rule cascade and the weakly supervised scorer. Low-quality texts are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headworks.llm import quality_rules as rules
from headworks.llm import queries, weak_labels
from headworks.llm.measures import TextMetrics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    edge_case_texts,
    documents,
    sort_rows,
    prose,
    collect_sorted_rows,
    split_into_words,
)
from tests.support import SMALL

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
)
LOW_QUALITY_GENERATORS = {
    "repeated_phrases": lambda seed: f"{prose(seed, 2)} " * 60,
    "repeated_lines": lambda seed: prose(seed) + "\nRead more" * 9,
    "many_symbols": lambda seed: prose(seed).replace(" ", " | "),
    "mostly_capitals": lambda seed: prose(seed).upper().replace(" ", "!! "),
    "few_letters": lambda seed: prose(seed, letters="0123456789a"),
}


def count_by_hand(text: str | None) -> tuple:
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        n_dup_lines,
        len(repeated),
        len(set(words)),
    )


repetitive_texts = st.lists(
    st.sampled_from(["a ", "b ", "a\n", "\n", "#", "a-long-one ", "a-long-onu "])
).map("".join)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.none() | edge_case_texts | repetitive_texts, st.booleans()),
        min_size=1,
        max_size=5,
    )
)
def test_metrics_match_reference_counts_for_batch_and_subset(rows):
    texts, mask = zip(*rows)
    batch = TextMetrics(pa.array(texts, pa.string()))
    assert list(zip(*(getattr(batch, name) for name in COUNT_COLUMNS))) == list(
        map(count_by_hand, texts)
    )
    subset = batch.subset(np.array(mask))
    assert list(zip(*(getattr(subset, name) for name in COUNT_COLUMNS))) == [
        count_by_hand(text) for text, keep in rows if keep
    ]


def test_rules_are_ordered_by_marginal_selectivity_per_cost():
    candidates = [
        rules.Rule(name, len) for name in ("dear", "cheap", "echo of cheap", "idle")
    ]
    rejections = np.array(
        [[1, 1, 1, 0]] * 2 + [[1, 0, 0, 0]] * 4 + [[0, 0, 0, 0]] * 4, bool
    )
    steps = rules.order_rules(candidates, np.array([10, 1, 2, 0.5]), rejections).steps
    assert [(step.rule.name, step.selectivity) for step in steps] == [
        ("cheap", 0.2),
        ("dear", 0.5),
        ("idle", 0),
        ("echo of cheap", 0),
    ]


def test_cascade_short_circuits_on_first_rejection():
    batch_sizes = []

    def make_word_count_step(count: int) -> rules.CascadeStep:
        return rules.CascadeStep(
            rules.Rule(
                str(count),
                lambda text: batch_sizes.append(len(text)) or text.n_words == count,
            ),
            0,
            0,
        )

    batch = TextMetrics(pa.array(["a", "a b", "b", "a b c"]))
    assert rules.Cascade(
        [make_word_count_step(count) for count in (1, 2, 3, 4)]
    ).first_rejection(batch).to_pylist() == [*"1213"]
    assert batch_sizes == [4, 2, 1]


def test_plan_cascade_orders_cheaper_equivalent_rule_first(spark):
    slow_rule = rules.Rule(
        "slow", lambda text: text.n_words < min(50, sum(range(2_000_000)))
    )
    docs = documents(spark, [(size, prose(size, size)) for size in range(0, 200, 5)])
    first, second = rules.plan_cascade(docs, [slow_rule, rules.RULES[0]]).steps
    assert (first.rule.name, first.selectivity, second.selectivity) == (
        "too_short",
        0.25,
        0,
    )
    assert first.cost < second.cost


def test_each_rule_rejects_its_target_text_regardless_of_order():
    texts = {name: generate(1) for name, generate in LOW_QUALITY_GENERATORS.items()}
    texts |= {
        None: prose(1, 50),
        "too_short": prose(1, 49),
        "odd_word_length": prose(1).replace(" ", "x" * 12 + " "),
    }
    for order in (rules.RULES, rules.RULES[::-1]):
        cascade = rules.Cascade([rules.CascadeStep(rule, 0, 0) for rule in order])
        assert cascade.first_rejection(
            TextMetrics(pa.array(texts.values()))
        ).to_pylist() == list(texts)


def test_cascade_handles_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    cascade = rules.plan_cascade(docs)
    expected = (
        (doc_id, *count_by_hand(text), len(split_into_words(text)) >= 50)
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert collect_sorted_rows(
        rules.apply_cascade(docs, cascade, COUNT_COLUMNS).drop("rejected_by")
    ) == sort_rows(expected)
    assert collect_sorted_rows(rules.keep_passing(docs, cascade)) == [
        row for row in collect_sorted_rows(docs) if len(split_into_words(row[1])) >= 50
    ]


def test_cascade_and_scorer_handle_empty_table(spark):
    docs = documents(spark, [])
    cascade = rules.plan_cascade(docs)
    model = weak_labels.fit_quality_model(docs)
    assert (
        rules.apply_cascade(docs, cascade).collect()
        == weak_labels.score_quality(docs, model).collect()
        == []
    )
    assert model.scores(pa.array(["word", ""])).to_pylist() == [0.5, 0]


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    polarities = np.array([False] * 5 + [True])
    is_good = rng.random(100_000) < 0.8
    rates = np.where(
        is_good[:, None],
        [0.01, 0.02, 0.05, 0.1, 0.4, 0.8],
        [0.9, 0.7, 0.8, 0.6, 0.4, 0.2],
    )
    votes = rng.random(rates.shape) < rates
    model = weak_labels.fit_label_model(
        *np.unique(votes, axis=0, return_counts=True), polarities
    )

    accuracies = [
        (is_good[fired] == polarity).mean()
        for fired, polarity in zip(votes.T, polarities)
    ]
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.015
    ) and model.good_share == pytest.approx(0.8, abs=0.01)
    majority_vote = votes @ np.where(polarities, 1, -1) >= 0
    assert ((model.posterior(votes) > 0.5) == is_good).mean() > max(
        0.98, (majority_vote == is_good).mean() + 0.05
    )


def test_scorer_learns_low_quality_from_bounded_sample_regardless_of_partitioning(
    spark,
):
    def make_corpus(seeds):
        generators = LOW_QUALITY_GENERATORS | {
            "repeated_lines": lambda seed: f"{prose(seed, 16)}\n" * 8
        }
        return [prose(seed) for seed in seeds], [
            generate(seed) for seed in seeds[:12] for generate in generators.values()
        ]

    docs = documents(spark, enumerate(sum(make_corpus(range(400)), [])))
    model, repartitioned_model = (
        weak_labels.fit_quality_model(docs.repartition(count), max_training_rows=150)
        for count in (1, 3)
    )
    assert (model.weights == repartitioned_model.weights).all()
    clean_scores, low_quality_scores = (
        model.scores(pa.array(texts)).to_numpy()
        for texts in make_corpus(range(1000, 1100))
    )
    assert low_quality_scores.max() < 0.5 < clean_scores.min()


def test_quality_filter_keeps_all_rows_of_clean_corpus(spark):
    docs = documents(spark, [(seed, prose(seed, 1 + seed)) for seed in range(200)])
    assert (
        weak_labels.filter_by_quality(docs, weak_labels.fit_quality_model(docs)).count()
        == 200
    )


def test_scorer_handles_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    model = weak_labels.fit_quality_model(docs)
    scored = weak_labels.score_quality(docs, model).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row[1:] for row in scored if row.doc_id in (1, 2, 3)} == {(0, False)}
    filtered = weak_labels.filter_by_quality(docs, model)
    assert collect_sorted_rows(filtered.select("doc_id")) == sort_rows(
        (row.doc_id,) for row in scored if row.kept
    )
    assert (
        filtered.columns == docs.columns
        and filtered.where(f"doc_id IN (6, 7, {2**62})").count() == 4
    )


def test_scorer_and_cascade_agree_with_held_out_labels(spark):
    labels = queries.read_table(spark, SMALL, "labels")
    scored = queries.weak_label_quality(spark, SMALL).join(labels, "doc_id").toPandas()
    keep_rate = scored.groupby("quality").kept.mean()
    assert keep_rate[0] < 0.1 and keep_rate[1] > 0.98
    cascade_result = (
        queries.quality_rule_cascade(spark, SMALL).join(labels, "doc_id").toPandas()
    )
    assert not cascade_result[cascade_result.base_failed].kept.any()
    assert (cascade_result.kept == (cascade_result.quality == 1))[
        cascade_result.n_words >= 50
    ].mean() > 0.99
