"""Train a quality classifier with weak supervision instead of manual labels.

Heuristic labellers vote on every document; they overlap, are noisy and often abstain. Expectation-maximisation
estimates each labeller's accuracy from their agreement, which turns a document's votes into the probability that it is
good. These soft labels train a linear scorer on hashed features, which also scores documents that no labeller covers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when

from headworks.llm.arrays import (
    mix64,
    offsets_to_row_indices,
    row_sums,
    to_lists,
    to_struct,
)
from headworks.llm.measures import TextMetrics
from headworks.llm.tasks import batch_udf, select_id_and_text
from headworks.operators.sampling import uniform
from headworks.session import materialize

# Votes are aggregated into counts of at most 2 ** MAX_LABELLERS patterns before the label model is fitted.
MAX_LABELLERS = 16
# Number of hash buckets per feature family: words, word suffixes and binned ratios.
_BUCKETS = 1024
_N_FEATURES = 3 * _BUCKETS
_RATIO_STEPS = np.array(
    [0.01, 0.03, 0.06, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.75, 0.9]
)


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes good or bad when ``fires`` is true and abstains otherwise."""

    name: str
    says_good: bool
    fires: Callable[[TextMetrics], np.ndarray]


LABELLERS = (
    Labeller("no_letters", False, lambda metrics: metrics.n_letters == 0),
    Labeller(
        "few_letters",
        False,
        lambda metrics: metrics.n_letters + 20 < 0.5 * metrics.word_chars,
    ),
    Labeller(
        "many_symbols", False, lambda metrics: metrics.n_symbols > 0.1 * metrics.n_words
    ),
    Labeller(
        "much_punctuation",
        False,
        lambda metrics: metrics.n_punctuation > 5 + 0.12 * metrics.word_chars,
    ),
    Labeller(
        "mostly_capitals",
        False,
        lambda metrics: metrics.n_capitals > 3 + 0.6 * metrics.n_letters,
    ),
    Labeller(
        "many_exclamations",
        False,
        lambda metrics: metrics.n_exclamations > 2 + 0.2 * metrics.n_words,
    ),
    Labeller(
        "repeated_phrases",
        False,
        lambda metrics: metrics.n_repeat_words > 0.6 * metrics.n_words,
    ),
    Labeller(
        "repeated_lines",
        False,
        lambda metrics: metrics.n_dup_lines > 0.4 * metrics.n_lines,
    ),
    Labeller(
        "small_vocabulary",
        False,
        lambda metrics: metrics.n_distinct_words < metrics.n_words**0.65,
    ),
    Labeller(
        "plain_words",
        True,
        lambda metrics: metrics.n_letters - metrics.n_capitals
        > 0.88 * metrics.word_chars,
    ),
    Labeller(
        "fresh_phrases",
        True,
        lambda metrics: metrics.n_repeat_words < 0.2 * metrics.n_words,
    ),
    Labeller(
        "sentences",
        True,
        lambda metrics: metrics.n_full_stops
        > metrics.n_symbols + metrics.n_exclamations,
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each labeller's firing rate on good and bad documents."""

    says_good: np.ndarray
    good_share: float
    rate_if_good: np.ndarray
    rate_if_bad: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each labeller is correct when it votes."""
        joint_good = self.good_share * self.rate_if_good
        joint_bad = (1 - self.good_share) * self.rate_if_bad
        return np.where(self.says_good, joint_good, joint_bad) / (
            joint_good + joint_bad
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes.

        A document with no negative votes is always good. Without this constraint, the fit would split even a clean
        corpus into two classes.
        """
        ratios = np.where(
            votes,
            self.rate_if_good / self.rate_if_bad,
            (1 - self.rate_if_good) / (1 - self.rate_if_bad),
        )
        log_odds = np.log(self.good_share / (1 - self.good_share)) + np.log(ratios).sum(
            axis=1
        )
        return np.where(votes[:, ~self.says_good].any(axis=1), _sigmoid(log_odds), 1.0)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    is_positive: np.ndarray,
    prior_weight: float = 0.002,
    tolerance: float = 1e-7,
) -> LabelModel:
    """Run expectation-maximisation on vote patterns weighted by ``counts`` until the posteriors converge.

    The prior assumes that labellers are right more often than wrong. ``prior_weight`` is its weight as a fraction
    of the corpus, regardless of corpus size.
    """
    frequencies = counts / max(counts.sum(), 1)

    def estimate_rates(
        class_weights: np.ndarray, votes_for_class: np.ndarray
    ) -> np.ndarray:
        prior = np.where(votes_for_class, 0.5, 0.1)
        return (class_weights @ votes + prior_weight * prior) / (
            class_weights.sum() + prior_weight
        )

    probs = 1.0 - votes[:, ~is_positive].any(axis=1)
    while True:
        good_share = (frequencies @ probs + prior_weight) / (
            frequencies.sum() + 2 * prior_weight
        )
        rates = estimate_rates(frequencies * probs, is_positive), estimate_rates(
            frequencies * (1 - probs), ~is_positive
        )
        model = LabelModel(is_positive, good_share, *rates)
        probs, prev_probs = model.posterior(votes), probs
        if np.abs(probs - prev_probs).max(initial=0) < tolerance:
            return model


def _hashed_features(batch: TextMetrics) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse feature matrix with one row per text, in CSR form: column indices, values and row offsets.

    Word and two-byte suffix features hold the square root of their frequency. Each count ratio activates one
    feature per threshold that it exceeds, so that a linear scorer can learn cutoffs.
    """
    rows = offsets_to_row_indices(batch.words.offsets)
    ends = batch.words.ends
    suffixes = (
        batch.bytes[np.maximum(ends - 2, batch.words.starts)].astype(np.int64) << 8
        | batch.bytes[ends - 1]
    )
    fractions = (
        (batch.n_letters, batch.word_chars),
        (batch.n_punctuation, batch.word_chars),
        (batch.n_words, batch.word_chars),
        (batch.n_capitals, batch.n_letters),
        (batch.n_symbols, batch.n_words),
        (batch.n_exclamations, batch.n_words),
        (batch.n_repeat_words, batch.n_words),
        (batch.n_dup_lines, batch.n_lines),
    )
    ratios = np.stack(
        [count / np.maximum(total, 1) for count, total in fractions], axis=1
    )
    bin_rows, bins = np.nonzero(
        (ratios[:, :, None] > _RATIO_STEPS).reshape(len(batch), -1)
    )

    families = (
        (rows, batch.word_hashes),
        (rows, mix64(suffixes)),
        (bin_rows, mix64(bins)),
    )
    flat_indices = [
        row_indices * _N_FEATURES
        + family * _BUCKETS
        + (hashes.view(np.int64) & (_BUCKETS - 1))
        for family, (row_indices, hashes) in enumerate(families)
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, _N_FEATURES)
    values = np.where(
        columns < 2 * _BUCKETS,
        np.sqrt(counts / np.maximum(batch.n_words, 1)[rows]),
        0.25,
    )
    return columns, values, np.searchsorted(rows, np.arange(len(batch) + 1))


def _fit_scorer(
    features: np.ndarray, labels: np.ndarray, l2: float = 1e-4, tolerance: float = 2e-4
) -> np.ndarray:
    """Fit logistic regression on soft labels by accelerated gradient descent until the gradient is within tolerance."""
    smoothness = np.einsum("ij,ij->", features, features) / len(features) / 4 + l2
    momentum = float((1 - np.sqrt(l2 / smoothness)) / (1 + np.sqrt(l2 / smoothness)))
    weights = lookahead = np.zeros(features.shape[1], np.float32)
    while True:
        grad = (
            _sigmoid(features @ lookahead) - labels.astype(np.float32)
        ) @ features / len(features) + l2 * lookahead
        if np.linalg.norm(grad) < tolerance:
            return lookahead
        weights, prev_weights = lookahead - grad / float(smoothness), weights
        lookahead = weights + momentum * (weights - prev_weights)


@dataclass(frozen=True)
class QualityModel:
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Score each text from 0 (low quality) to 1 (high quality). A text without words scores 0."""
        batch = TextMetrics(texts)
        columns, values, offsets = _hashed_features(batch)
        scores = _sigmoid(
            row_sums(values * self.weights[columns], offsets) + self.intercept
        )
        return pa.array(np.where(batch.n_words > 0, scores, 0.0))


def _training_rows(
    docs: DataFrame, sample_keys: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the dense features, with a trailing intercept column, and the vote patterns of a bounded sample."""

    def featurise(texts: pa.Array) -> pa.Array:
        columns, values, offsets = _hashed_features(TextMetrics(texts))
        return to_lists(
            to_struct(column=columns.astype(np.int16), value=values.astype(np.float32)),
            offsets,
        )

    sparse_features = batch_udf(
        docs.sparkSession, featurise, "array<struct<column: short, value: float>>"
    )("text")
    sample = (
        docs.join(broadcast(sample_keys), "draw")
        .select("draw", "pattern", "text")
        .distinct()
    )
    table = (
        sample.select("draw", "pattern", sparse_features.alias("cells"))
        .toArrow()
        .sort_by("draw")
    )
    rows = table["cells"].combine_chunks()
    columns, values = (field.to_numpy() for field in rows.flatten().flatten())
    features = np.zeros((len(table), _N_FEATURES + 1), np.float32)
    features[rows.value_parent_indices().to_numpy(), columns], features[:, -1] = (
        values,
        1,
    )
    return features, table["pattern"].to_numpy()


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_training_rows: int = 4000,
) -> QualityModel:
    """Fit the label model on the votes of all documents, and the scorer on at most ``max_training_rows`` of them.

    The sample is stratified: half comes from documents that are probably bad, so that rare low-quality text is
    represented. Sampling uses a hash of id and text and does not depend on partitioning. A model fitted on empty
    input keeps every text that contains a word.
    """
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(f"At most {MAX_LABELLERS} labellers can be combined")
    bits = 1 << np.arange(len(labellers))

    def vote(texts: pa.Array) -> pa.Array:
        batch = TextMetrics(texts)
        return pa.array(
            bits @ np.stack([labeller.fires(batch) for labeller in labellers])
        )

    def unpack(patterns: np.ndarray) -> np.ndarray:
        return (patterns[:, None] & bits) != 0

    keyed_docs = select_id_and_text(docs).withColumn(
        "draw", uniform("quality", "doc_id", "text")
    )
    votes = materialize(
        keyed_docs.select(
            "draw", batch_udf(docs.sparkSession, vote, "long")("text").alias("pattern")
        )
    )
    pattern_counts = votes.groupBy("pattern").count().toArrow().sort_by("pattern")
    patterns = pattern_counts["pattern"].to_numpy()
    counts = pattern_counts["count"].to_numpy()
    label_model = fit_label_model(
        unpack(patterns),
        counts,
        np.array([labeller.says_good for labeller in labellers]),
    )

    is_bad = label_model.posterior(unpack(patterns)) < 0.5
    class_size = when(
        col("pattern").isin(patterns[is_bad].tolist()), int(counts[is_bad].sum())
    )
    approx_rank = col("draw") * class_size.otherwise(int(counts[~is_bad].sum()))
    sample_keys = (
        votes.where(approx_rank < max_training_rows)
        .distinct()
        .orderBy(approx_rank)
        .limit(max_training_rows)
    )
    features, sampled_patterns = _training_rows(keyed_docs, sample_keys)
    if not len(features):
        return QualityModel(label_model, np.zeros(_N_FEATURES), 0.0)
    weights = _fit_scorer(features, label_model.posterior(unpack(sampled_patterns)))
    return QualityModel(label_model, weights[:-1], float(weights[-1]))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``kept`` for each row, without a shuffle. Null or empty text scores 0."""
    score = batch_udf(docs.sparkSession, model.scores, "double")("text")
    return (
        select_id_and_text(docs)
        .select("doc_id", score.alias("score"))
        .withColumn("kept", col("score") >= threshold)
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return docs.where(
        batch_udf(docs.sparkSession, model.scores, "double")(col("text").cast("string"))
        >= threshold
    )
