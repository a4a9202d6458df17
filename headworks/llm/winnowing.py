"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only built-in Spark functions.

Each k-gram of units gets a rolling hash. From each sliding window of ``window`` hashes, the minimum (rightmost on ties)
is selected with its position. Two texts that share ``k + window - 1`` consecutive units are guaranteed to share a
fingerprint within that passage, and a shared passage shorter than ``k`` is never reported. Case, punctuation and
whitespace are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_repeat,
    array_union,
    bitwise_not,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

# Thai, Lao, Myanmar, Khmer, kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
WORDS = rf"[a-z0-9[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]]+|[{_UNSPACED}]"
CHARACTERS = r"[\p{L}\p{M}\p{N}]"

# Appending to a Spark array copies it, so the rolling hash is reseeded after each chunk of this many units.
_STRETCH = 12
_POSITION_MASK = (1 << 31) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Referencing it in a lambda would re-evaluate it per element."""
    return transform(array(value), body)[0]


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )


@dataclass(frozen=True)
class Winnowing:
    """Winnowing fingerprinter. ``unit`` is the token regex: :data:`WORDS`, or :data:`CHARACTERS` with larger ``k``."""

    k: int = 4
    window: int = 8
    unit: str = WORDS

    def __post_init__(self) -> None:
        if not 0 < self.k < 64 or self.window < 1:
            raise ValueError("k must be between 1 and 63, and the window positive")

    def gram_hashes(self, text: Column) -> Column:
        """Compute each k-gram's cyclic polynomial hash: rotate, remove the outgoing unit and add the incoming one.

        Non-blank text with fewer than ``k`` units, including symbol-only text, yields one hash. Blank text yields none.
        """
        text = coalesce(text, lit(""))
        units = transform(
            regexp_extract_all(lower(text), lit(self.unit), 0),
            lambda unit: xxhash64(unit),
        )

        def pad(unit_hashes: Column) -> Column:
            pad_value = when(size(unit_hashes) == 0, xxhash64(text)).otherwise(0)
            return concat(
                unit_hashes, array_repeat(pad_value, self.k - size(unit_hashes))
            )

        return when(text.rlike(r"\S"), _let(_let(units, pad), self._roll)).otherwise(
            array().cast("array<long>")
        )

    def _roll(self, units: Column) -> Column:
        def append_next_hash(hashes: Column, position: Column) -> Column:
            delta = _rotate_left(get(units, position - 1), self.k).bitwiseXOR(
                get(units, position + (self.k - 1))
            )
            return concat(
                hashes, array(_rotate_left(element_at(hashes, -1), 1).bitwiseXOR(delta))
            )

        def hash_chunk(start: Column) -> Column:
            terms = (
                _rotate_left(units[start + i], self.k - 1 - i) for i in range(self.k)
            )
            seed = reduce(lambda acc, term: acc.bitwiseXOR(term), terms)
            return aggregate(
                sequence(start + 1, start + (_STRETCH - 1)),
                array(seed),
                append_next_hash,
            )

        n_grams = size(units) - (self.k - 1)
        return F.slice(
            flatten(
                transform(sequence(lit(0), n_grams - 1, lit(_STRETCH)), hash_chunk)
            ),
            1,
            n_grams,
        )

    def _select(self, hashes: Column) -> Column:
        """Select each window's minimum hash by its upper 33 bits. The key's lower bits hold the inverted position."""

        def to_sort_key(value: Column, position: Column) -> Column:
            return value.bitwiseOR(_POSITION_MASK) - position

        def find_window_minima(keys: Column) -> Column:
            starts = sequence(lit(1), greatest(size(keys) - (self.window - 1), lit(1)))
            minima = transform(
                starts, lambda start: array_min(F.slice(keys, start, self.window))
            )
            return array_compact(array_distinct(minima))

        def to_entry(key: Column) -> Column:
            position = bitwise_not(key).bitwiseAND(_POSITION_MASK).cast("int")
            return struct(position.alias("position"), hashes[position].alias("hash"))

        return transform(
            _let(transform(hashes, to_sort_key), find_window_minima), to_entry
        )

    def fingerprint(self, text: Column) -> Column:
        """Return the selected ``position`` (zero-based, in units) and ``hash`` pairs, ordered by position."""
        return _let(self.gram_hashes(text), self._select)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints score 1."""
    hashes_a, hashes_b = left["hash"], right["hash"]
    n_shared = size(array_intersect(hashes_a, hashes_b))
    n_total = size(array_union(hashes_a, hashes_b))
    return coalesce(try_divide(n_shared, n_total), lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:HASH`` pairs."""
    return array_join(
        transform(
            fingerprint, lambda x: concat_ws(":", x["position"], F.hex(x["hash"]))
        ),
        " ",
    )


def compute_document_fingerprints(
    docs: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for each row, in time linear in text length and without a shuffle.

    Null, empty or blank text has an empty fingerprint. Any other text has at least one entry.
    """
    return docs.select(
        "doc_id", winnowing.fingerprint(col("text").cast("string")).alias("fingerprint")
    )
