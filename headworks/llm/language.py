"""Word-level language identification, with support for code-switching within a sentence.

A linear-chain conditional random field (CRF) combines each word's affix, character n-gram and lexicon features with
learned transition scores, and forward-backward computes the per-word marginals. A document's language is the one
with the highest expected word count. Training needs only document-level labels: runs of words from documents in
different languages are concatenated into synthetic code-switched sequences.

A word is a lowercased sequence of letters and combining marks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    ceil,
    col,
    inline_outer,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from headworks.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    ragged_range,
    offsets_to_row_indices,
    row_sums,
    span_hashes,
    to_lists,
    to_struct,
)
from headworks.llm.crf import ChainBatch, Crf, SparseFeatures, fit_crf, forward_backward
from headworks.llm.tasks import BATCH_BYTES, batch_udf, select_id_and_text
from headworks.llm.texts import CharClass, Spans, TextBatch
from headworks.operators.sampling import uniform

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 17
_LONGEST_GRAM = 3
_LONGEST_AFFIX = 4
_RUN_WORDS = 16
_RUN = rf"(?:[\p{{L}}\p{{M}}]{{1,32}}[^\p{{L}}\p{{M}}\n]{{0,8}}){{1,{_RUN_WORDS}}}"
_RUNS_PER_CHAIN = 3
_RUNS_PER_STEP = 96
_MIN_STEPS = 200


@dataclass(frozen=True)
class _WordBatch:
    """A tokenized batch of texts. ``types`` holds vocabulary ids, so identical words share a hash and features."""

    code_points: np.ndarray
    spans: Spans
    text_offsets: np.ndarray
    types: np.ndarray
    type_hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _WordBatch:
        batch = TextBatch(pc.utf8_lower(texts))
        has_letter = np.repeat(
            batch.count(CharClass.LETTER) > 0, np.diff(batch.char_offsets)
        )
        spans = Spans.where(
            batch.is_kind(CharClass.LETTER | CharClass.ACCENT) & has_letter,
            batch.char_offsets,
        )
        types, type_hashes = pd.factorize(
            span_hashes(batch.code_points, spans.starts, spans.ends)
        )
        return cls(batch.code_points, spans, batch.char_offsets, types, type_hashes)

    def one_of_each_type(self) -> np.ndarray:
        word_indices = np.zeros(len(self.type_hashes), np.int64)
        word_indices[self.types] = np.arange(len(self.types))
        return word_indices

    def features(self, word_indices: np.ndarray, lexicon: pd.Series) -> SparseFeatures:
        """Build hashed features for the given words: word identity, lexicon membership, n-grams and affixes."""
        starts = self.spans.starts[word_indices]
        lengths = (self.spans.ends - self.spans.starts)[word_indices]
        offsets = lengths_to_offsets(lengths)
        all_rows = np.arange(len(word_indices))
        chars = self.code_points[ragged_range(starts, lengths)]
        char_rows = offsets_to_row_indices(offsets)
        chars_left = offsets[1:][char_rows] - np.arange(len(chars))

        hashes = self.type_hashes[self.types[word_indices]]
        families = [
            (all_rows, hashes),
            (all_rows, lexicon.reindex(hashes, fill_value=0).to_numpy()),
        ]
        ngrams = np.zeros(len(chars), np.uint64)
        for size in range(1, _LONGEST_AFFIX + 1):
            ngrams = ngrams * GOLDEN_RATIO_64 + np.roll(chars, 1 - size)
            affix_rows = np.flatnonzero(lengths >= size)
            prefixes = ngrams[offsets[affix_rows]]
            suffixes = ngrams[offsets[affix_rows + 1] - size]
            families += [(affix_rows, prefixes), (affix_rows, suffixes)]
            if size <= _LONGEST_GRAM:
                families.append(
                    (char_rows[chars_left >= size], ngrams[chars_left >= size])
                )

        factors = mix64(np.arange(len(families))) | np.uint64(1)
        columns = np.concatenate(
            [
                (values + GOLDEN_RATIO_64) * factor
                for (_, values), factor in zip(families, factors)
            ]
        )
        columns >>= np.uint64(64 - _FEATURE_BITS)
        return SparseFeatures(
            np.concatenate([rows for rows, _ in families]),
            columns.view(np.int64),
            len(word_indices),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A CRF language tagger. ``lexicon`` maps a word's hash to a hash of the set of languages it is common in."""

    languages: Sequence[str]
    lexicon: pd.Series
    crf: Crf

    def _marginals(self, words: _WordBatch) -> np.ndarray:
        scores = self.crf.scores(words.features(words.one_of_each_type(), self.lexicon))
        return forward_backward(
            scores[words.types], words.spans.offsets, self.crf.transitions
        )[0]

    def classify(self, texts: pa.Array) -> pa.Array:
        words = _WordBatch.of(texts)
        expected_words = row_sums(
            self._marginals(words), words.spans.offsets, np.float64
        )
        n_words = np.diff(words.spans.offsets)
        langs = np.where(
            n_words > 0,
            np.array(self.languages, object)[expected_words.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = np.minimum(expected_words.max(axis=1) / np.maximum(n_words, 1), 1.0)
        return to_struct(
            lang_pred=pa.array(langs, pa.string()),
            score=np.where(langs == UNDETERMINED, 0.0, scores),
        )

    def segment(self, texts: pa.Array) -> pa.Array:
        words = _WordBatch.of(texts)
        marginals = self._marginals(words)
        text_indices = offsets_to_row_indices(words.spans.offsets)
        labels = marginals.argmax(axis=1)
        span_starts = np.flatnonzero(
            np.diff(text_indices * len(self.languages) + labels, prepend=-1)
        )
        bounds = np.append(span_starts, len(labels))
        text_start = words.text_offsets[text_indices[span_starts]]
        spans = to_struct(
            start=words.spans.starts[span_starts] - text_start,
            end=words.spans.ends[bounds[1:] - 1] - text_start,
            lang=pa.array(self.languages).take(labels[span_starts]),
            score=row_sums(marginals.max(axis=1), bounds, np.float64) / np.diff(bounds),
        )
        return to_lists(spans, np.searchsorted(span_starts, words.spans.offsets))


def _sample_runs(labelled: DataFrame, max_runs: int) -> pa.Table:
    """Sample up to ``max_runs`` short word runs in random order, roughly balanced by language where the data allows."""
    n_texts = approx_count_distinct("text").alias("n_texts")
    lang_counts = (
        labelled.groupBy("lang").agg(n_texts).limit(MAX_LANGUAGES + 1).toArrow()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    runs_per_document = lit(max_runs / max(len(lang_counts), 1)) / col("n_texts")
    with_counts = labelled.join(
        broadcast(labelled.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    sampled = with_counts.where(
        uniform("language", "text") < runs_per_document
    ).distinct()
    runs = regexp_extract_all("text", lit(_RUN), 0)
    shuffled = sort_array(
        transform(runs, lambda run, i: struct(xxhash64(run, i), run.alias("run")))
    )
    selected = F.slice(shuffled, 1, ceil(runs_per_document).cast("int"))["run"]
    exploded = sampled.select(
        "lang",
        xxhash64("text").alias("source"),
        posexplode(selected).alias("rank", "run"),
    )
    return (
        exploded.orderBy(xxhash64("source", "rank", "lang"))
        .limit(max_runs)
        .select("lang", "run")
        .toArrow()
    )


def _build_lexicon(runs: pa.Array, labels: np.ndarray, min_count: int = 3) -> pd.Series:
    words = _WordBatch.of(runs)
    lang_hashes = np.repeat(mix64(labels), np.diff(words.spans.offsets))
    counts = pd.DataFrame(
        {"word": words.type_hashes[words.types], "language": lang_hashes}
    ).value_counts()
    # Require at least 10% of a word's occurrences, since quotations leak a few words into other languages.
    is_common = (counts >= min_count) & (
        10 * counts >= counts.groupby("word").transform("sum")
    )
    return counts[is_common].reset_index().groupby("word")["language"].sum()


def fit_language_model(
    docs: DataFrame, max_training_words: int = 200_000, epochs: int = 3
) -> LanguageModel:
    """Train a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Training uses a hash-based sample of at most ``max_training_words`` words, drawn from all parts of the texts and
    balanced across languages. Duplicate texts count once. If no rows qualify, the model labels every text as
    undetermined.
    """
    projected = docs.select(col("text").cast("string"), col("lang").cast("string"))
    labelled = projected.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sample = _sample_runs(labelled, max_training_words // _RUN_WORDS)
    runs = sample["run"].combine_chunks()
    labels, languages = pd.factorize(sample["lang"].to_numpy(), sort=True)
    languages = languages.tolist() or [UNDETERMINED]
    lexicon = _build_lexicon(runs, labels)

    def build_batch(start: int) -> ChainBatch:
        words = _WordBatch.of(runs[start : start + _RUNS_PER_STEP])
        run_offsets = words.spans.offsets
        word_labels = np.repeat(
            labels[start : start + _RUNS_PER_STEP], np.diff(run_offsets)
        )
        chain_offsets = np.append(run_offsets[:-1:_RUNS_PER_CHAIN], run_offsets[-1])
        return ChainBatch(
            words.features(np.arange(run_offsets[-1]), lexicon),
            word_labels,
            chain_offsets,
        )

    batches = [build_batch(start) for start in range(0, len(runs), _RUNS_PER_STEP)]
    epochs = max(epochs, _MIN_STEPS // max(len(batches), 1))
    return LanguageModel(
        languages, lexicon, fit_crf(batches, len(languages), 1 << _FEATURE_BITS, epochs)
    )


def _apply_model(
    docs: DataFrame,
    model: LanguageModel,
    method: Callable[[LanguageModel, pa.Array], pa.Array],
    return_type: str,
) -> DataFrame:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    # Each word stores one probability per language, so shrink the batches as the number of languages grows.
    max_bytes = BATCH_BYTES * 8 // max(len(model.languages), 8)
    prediction = batch_udf(
        docs.sparkSession,
        lambda texts: method(model_bc.value, texts),
        return_type,
        max_bytes,
    )("text")
    return select_id_and_text(docs).select("doc_id", prediction.alias("found"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` (the expected fraction of words in that language) for each row.

    Null texts and texts without letters get ``und`` with score 0. Ties are broken alphabetically.
    Does not shuffle.
    """
    return _apply_model(
        docs, model, LanguageModel.classify, "lang_pred string, score double"
    ).select("doc_id", "found.*")


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per single-language span: ``doc_id``, ``start``, ``end``, ``lang`` and ``score``.

    Positions are zero-based code point offsets, and ``end`` is exclusive. Texts without letters produce no rows.
    """
    spans = _apply_model(
        docs,
        model,
        LanguageModel.segment,
        "array<struct<start:long, end:long, lang:string, score:double>>",
    )
    return spans.select("doc_id", inline_outer("found")).where(col("lang").isNotNull())
