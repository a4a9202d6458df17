"""Filter out low-quality documents with a short-circuiting rule cascade: rejected documents skip the remaining rules.

Rule order affects the cost but never which documents are kept. It is chosen greedily from a sample: the next rule is
the one that rejects the most remaining documents per second of CPU time.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from headworks.llm.arrays import to_struct
from headworks.llm.measures import TextMetrics
from headworks.llm.tasks import (
    batch_udf,
    bounded_slices,
    select_id_and_text,
    map_batches,
)
from headworks.operators.sampling import SEED


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextMetrics], np.ndarray]


# These rules assume a language with space-delimited words.
RULES = (
    Rule("too_short", lambda m: m.n_words < 50),
    Rule("repeated_phrases", lambda m: 2 * m.n_repeat_words > m.n_words),
    Rule("repeated_lines", lambda m: m.n_dup_lines > 0.4 * m.n_lines),
    Rule("many_symbols", lambda m: m.n_symbols > 0.1 * m.n_words),
    Rule("mostly_capitals", lambda m: 2 * m.n_capitals > m.n_letters),
    Rule("few_letters", lambda m: 2 * m.n_letters < m.word_chars),
    Rule(
        "odd_word_length",
        lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 12 * m.n_words),
    ),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its cost in seconds per document, and its rejection rate on the sampled documents that reach it."""

    rule: Rule
    cost: float
    selectivity: float


@dataclass(frozen=True)
class Cascade:
    steps: Sequence[CascadeStep]

    def first_rejection(self, batch: TextMetrics) -> pa.Array:
        """Return the name of the first rule that rejects each text, or null if the text passes every rule."""
        rejected_by = np.full(len(batch), None)
        remaining = np.arange(len(batch))
        for step in self.steps:
            rejected = step.rule.rejects(batch)
            rejected_by[remaining[rejected]] = step.rule.name
            if rejected.all():
                break
            if rejected.any():
                remaining = remaining[~rejected]
                batch = batch.subset(~rejected)
        return pa.array(rejected_by, pa.string())


def order_rules(
    rules: Sequence[Rule], costs: np.ndarray, rejections: np.ndarray
) -> Cascade:
    """Order rules by rejection rate per unit cost. ``rejections`` has shape (sampled documents, rules).

    Rules overlap, so each is scored only on the documents that pass the earlier rules. Ties are broken by lower
    cost, then by input order.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        selectivity = rejections.sum(axis=0) / max(len(rejections), 1)
        best = max(
            remaining, key=lambda i: (selectivity[i] / max(costs[i], 1e-12), -costs[i])
        )
        steps.append(
            CascadeStep(rules[best], float(costs[best]), float(selectivity[best]))
        )
        rejections = rejections[~rejections[:, best]]
        remaining.remove(best)
    return Cascade(steps)


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 2000
) -> Cascade:
    """Profile each rule in isolation on the executors, using about ``sample_size`` documents, and order the rules."""

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in bounded_slices(batch["text"])
        ):
            seconds, rejections = [], []
            for rule in rules:
                rule.rejects(
                    TextMetrics(texts[:1])
                )  # Warm up to exclude one-time setup from the timing.
                start_time = time.process_time()
                rejections.append(rule.rejects(TextMetrics(texts)))
                seconds.append(time.process_time() - start_time)
            yield pa.record_batch(
                {
                    "seconds": [seconds],
                    "rejections": [np.stack(rejections, axis=1).tobytes()],
                }
            )

    fraction = min(sample_size / max(docs.count(), 1), 1.0)
    sample = select_id_and_text(docs).select("text").sample(fraction, seed=SEED)
    profiles = map_batches(
        sample, profile_rules, "seconds array<double>, rejections binary"
    ).collect()
    rejections = np.frombuffer(
        b"".join(profile.rejections for profile in profiles), bool
    ).reshape(-1, len(rules))
    seconds = np.reshape(
        [profile.seconds for profile in profiles], (-1, len(rules))
    ).sum(axis=0)
    return order_rules(rules, seconds / max(len(rejections), 1), rejections)


def apply_cascade(
    docs: DataFrame, cascade: Cascade, report: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the :class:`TextMetrics` named in ``report``, ``rejected_by`` and ``kept`` for each row.

    ``rejected_by`` is the first rule that the text fails, so unlike ``kept`` it depends on rule order. The default
    rules reject null or empty text as too short. Does not shuffle.
    """

    def evaluate_rules(texts: pa.Array) -> pa.Array:
        batch = TextMetrics(texts)
        return to_struct(
            **{name: getattr(batch, name) for name in report},
            rejected_by=cascade.first_rejection(batch),
        )

    schema = ", ".join([*(f"{name} long" for name in report), "rejected_by string"])
    evaluated = select_id_and_text(docs).select(
        "doc_id",
        batch_udf(docs.sparkSession, evaluate_rules, schema)("text").alias("verdict"),
    )
    return evaluated.select("doc_id", "verdict.*").withColumn(
        "kept", col("rejected_by").isNull()
    )


def keep_passing(docs: DataFrame, cascade: Cascade) -> DataFrame:
    """Return the rows that pass every rule, unchanged."""
    passes_udf = batch_udf(
        docs.sparkSession,
        lambda texts: cascade.first_rejection(TextMetrics(texts)).is_null(),
        "boolean",
    )
    return docs.where(passes_udf(col("text").cast("string")))
