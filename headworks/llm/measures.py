"""Text quality metrics used by the quality rules and weak labellers."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from headworks.llm.arrays import (
    distinct_in_rows,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    span_hashes,
)
from headworks.llm.texts import CharClass, Spans, TextBatch


def _duplicate_mask(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    same_as_next = np.flatnonzero(np.diff(keys[order]) == 0)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[same_as_next]] = is_duplicate[order[same_as_next + 1]] = True
    return is_duplicate


class TextMetrics(TextBatch):
    """Lazily computed metrics, with one value per text in the batch. All are 0 for a text without words.

    Words and lines are compared case-sensitively by their 64-bit hashes.
    """

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of non-whitespace code points."""
        return np.diff(self.char_offsets) - self.count(CharClass.SPACE)

    @cached_property
    def n_letters(self) -> np.ndarray:
        """Number of letters and combining marks."""
        return self.count(CharClass.LETTER | CharClass.ACCENT)

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self.count(CharClass.CAPITAL)

    @cached_property
    def n_punctuation(self) -> np.ndarray:
        """Number of punctuation marks and symbols of any kind."""
        return self.count(CharClass.PUNCTUATION)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Number of ``#*$%&|<>`` characters, which indicate leftover markup and menus."""
        return self.count(CharClass.SYMBOL)

    @cached_property
    def n_full_stops(self) -> np.ndarray:
        return self.count(CharClass.FULL_STOP)

    @cached_property
    def n_exclamations(self) -> np.ndarray:
        return self.count(CharClass.EXCLAMATION)

    @cached_property
    def n_distinct_words(self) -> np.ndarray:
        return np.diff(distinct_in_rows(self.word_hashes, self.words.offsets)[1])

    @cached_property
    def _lines(self) -> Spans:
        lines = Spans.where(self.bytes != 0x0A, self.byte_offsets)
        has_word = np.searchsorted(self.words.starts, lines.starts) < np.searchsorted(
            self.words.starts, lines.ends
        )
        offsets = lengths_to_offsets(row_sums(has_word, lines.offsets, np.int64))
        return Spans(lines.starts[has_word], lines.ends[has_word], offsets)

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines."""
        return np.diff(self._lines.offsets)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        hashes = span_hashes(self.bytes, self._lines.starts, self._lines.ends)
        return self.n_lines - np.diff(distinct_in_rows(hashes, self._lines.offsets)[1])

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a word trigram that occurs at least twice in the text."""
        trigram_hashes, is_complete = self.window_hashes(self.word_hashes, 3)
        salted_hashes = (
            trigram_hashes
            + mix64(np.arange(len(self)))[offsets_to_row_indices(self.words.offsets)]
        )
        is_repeat_start = _duplicate_mask(salted_hashes) & is_complete
        is_covered = is_repeat_start.copy()
        for shift in (1, 2):
            is_covered[shift:] |= is_repeat_start[:-shift]
        return row_sums(is_covered, self.words.offsets, np.int64)
