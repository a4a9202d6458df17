"""Represent a batch of texts as flat arrays, so a task can process millions of words without a Python loop."""

from __future__ import annotations

import enum
import sys
import unicodedata
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from headworks.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    mix64,
    lengths_to_offsets,
    row_sums,
    span_hashes,
    true_runs,
)

_ASCII_LOWER_CASE = bytes(range(256)).lower()


class CharClass(enum.IntFlag):
    """Character class flags. A character can belong to several classes."""

    SPACE = enum.auto()
    LETTER = enum.auto()
    CAPITAL = enum.auto()
    ACCENT = enum.auto()
    PUNCTUATION = enum.auto()
    SYMBOL = enum.auto()
    FULL_STOP = enum.auto()
    EXCLAMATION = enum.auto()


_EXPLICIT_CHAR_CLASSES = {
    CharClass.SPACE: " \t\n\v\f\r",
    CharClass.SYMBOL: "#*$%&|<>",
    CharClass.FULL_STOP: ".?。？",
    CharClass.EXCLAMATION: "!！",
}
_CATEGORY_CHAR_CLASSES = {
    "L": CharClass.LETTER,
    "Lu": CharClass.CAPITAL,
    "M": CharClass.ACCENT,
    "P": CharClass.PUNCTUATION,
    "S": CharClass.PUNCTUATION,
}


@cache
def _char_class_table(bits: int) -> np.ndarray:
    """Build a lookup table of character class flags for all code points that fit in ``bits`` bits."""
    characters = [chr(code) for code in range(min(1 << bits, sys.maxunicode + 1))]
    categories = np.array([unicodedata.category(character) for character in characters])
    table = np.zeros(len(characters), np.uint8)
    for prefix, char_class in _CATEGORY_CHAR_CLASSES.items():
        table[np.char.startswith(categories, prefix)] |= char_class.value
    for char_class, members in _EXPLICIT_CHAR_CLASSES.items():
        table[
            [code for code in map(ord, members) if code < len(table)]
        ] |= char_class.value
    return table


class Spans(NamedTuple):
    """Index ranges into a flat array. ``offsets`` delimits the spans that belong to each text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def where(cls, mask: np.ndarray, text_offsets: np.ndarray) -> Spans:
        starts, ends = true_runs(mask)
        return cls(starts, ends, np.searchsorted(starts, text_offsets))


class TextBatch:
    """Concatenated texts, each terminated by a newline so that no word or line crosses a text boundary.

    A word is a run of characters other than ASCII whitespace. Derived arrays are computed lazily.
    """

    def __init__(self, texts: pa.Array):
        self.texts = texts.cast(pa.string()).fill_null("")
        self.bytes, self.byte_offsets = from_binary(
            pc.binary_join_element_wise(self.texts, "", "\n"), np.uint8
        )

    def __len__(self) -> int:
        return len(self.texts)

    def subset(self, mask: np.ndarray) -> TextBatch:
        """Return a batch of the texts where ``mask`` is true, reusing any cached word spans and character classes."""
        filtered = type(self)(self.texts.filter(mask))
        if "words" in vars(self):
            shift = np.repeat(
                self.byte_offsets[:-1][mask] - filtered.byte_offsets[:-1],
                self.n_words[mask],
            )
            starts, ends = (
                bounds[np.repeat(mask, self.n_words)] - shift
                for bounds in self.words[:2]
            )
            filtered.words = Spans(starts, ends, lengths_to_offsets(self.n_words[mask]))
        if "_kinds" in vars(self):
            filtered._kinds = self._kinds[np.repeat(mask, np.diff(self.char_offsets))]
            filtered.char_offsets = lengths_to_offsets(np.diff(self.char_offsets)[mask])
        return filtered

    @cached_property
    def words(self) -> Spans:
        is_space = (self.bytes == 0x20) | ((self.bytes >= 0x09) & (self.bytes <= 0x0D))
        return Spans.where(~is_space, self.byte_offsets)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.words.offsets)

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return span_hashes(self.bytes, self.words.starts, self.words.ends)

    @cached_property
    def lower_word_hashes(self) -> np.ndarray:
        """Word hashes after ASCII-only lowercasing."""
        lowercased = np.frombuffer(
            self.bytes.tobytes().translate(_ASCII_LOWER_CASE), np.uint8
        )
        return span_hashes(lowercased, self.words.starts, self.words.ends)

    @cached_property
    def code_points(self) -> np.ndarray:
        return np.frombuffer(self.bytes.tobytes().decode().encode("utf-32-le"), "<u4")

    @cached_property
    def char_offsets(self) -> np.ndarray:
        return lengths_to_offsets(pc.utf8_length(self.texts).to_numpy() + 1)

    @cached_property
    def _kinds(self) -> np.ndarray:
        return _char_class_table(int(self.code_points.max(initial=0)).bit_length())[
            self.code_points
        ]

    def is_kind(self, char_classes: CharClass) -> np.ndarray:
        """Return a mask of the code points that belong to any of ``char_classes``."""
        return (self._kinds & char_classes.value) != 0

    def count(self, char_classes: CharClass) -> np.ndarray:
        """Count the characters in any of ``char_classes`` per text. The terminating newline counts as a space."""
        return row_sums(self.is_kind(char_classes), self.char_offsets, np.int64)

    def window_hashes(
        self, word_hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the ``width``-word window starting at each word, and whether it fits within its text."""
        words_left = np.repeat(self.words.offsets[1:], self.n_words) - np.arange(
            len(word_hashes)
        )
        hashes = word_hashes.copy()
        for offset in range(1, width):
            hashes *= GOLDEN_RATIO_64
            hashes[:-offset] += word_hashes[offset:] * (words_left[:-offset] > offset)
        return mix64(hashes), words_left >= width
