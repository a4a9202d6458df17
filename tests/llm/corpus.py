"""Synthetic test documents, edge-case rows that every operator must handle, and shared helpers."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from functools import cache

import numpy as np
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from headworks.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from headworks.llm.tokens import tokenizer_file
from tests.support import create_df

BYTE_BPE = tokenizer_file(BYTE_VOCABULARY)
WORD_BPE = tokenizer_file(WORD_VOCABULARY)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """row text_key ids part position start length offset sequence_id curve_key kept score found verdict
    draw pattern number numbers line tokens variant sketch digest parent node component_id fingerprint count host
    wrapper copy_number a.b""".split()

# Text fragments that splitting, normalisation and case folding are known to handle inconsistently.
_EDGE_CASE_FRAGMENTS = [
    *"abAB1.,'<|!",
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\0",
        "\x1c",
        "\x85",
        "\xa0",
        "\N{EM SPACE}",
        "\N{IDEOGRAPHIC SPACE}",
    ),
    *(
        "the",
        "ing",
        "'s",
        "'ll",
        "'RE",
        "<|endoftext|>",
        "<|startoftext|>",
        "endoftext|>",
    ),
    *("é", "ß", "İ", "ΑΣ", "水", "🚰"),
    *(
        "\N{COMBINING ACUTE ACCENT}",
        "\N{COMBINING DOT BELOW}",
        "\N{COMBINING LONG SOLIDUS OVERLAY}",
    ),
    *(
        "\N{HANGUL CHOSEONG KIYEOK}",
        "\N{HANGUL JUNGSEONG A}",
        "\N{HANGUL JONGSEONG KIYEOK}",
    ),
]
edge_case_texts = st.lists(
    st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=40
).map("".join)


def prose(seed: int, n_words: int = 120, letters: str = "etaonisrhldcumwp") -> str:
    """Generate seeded random text with eight words per sentence and two sentences per line."""
    rng = random.Random(seed)
    separators = {7: ". ", 15: ".\n"}
    words = (
        "".join(rng.choices(letters, k=rng.randint(3, 7))) + separators.get(i % 16, " ")
        for i in range(n_words)
    )
    return "".join(words).strip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n \r\n"),
    (4, "word"),
    (5, "12 + 34 = 46"),
    (6, prose(6)),
    (6, prose(6)),
    (7, prose(6)),
    (None, prose(8)),
    (None, None),
    (-9, "Ünïcode 水道 🚰 <|endoftext|> e\N{COMBINING ACUTE ACCENT}\0\n\nend\n"),
    (2**62, prose(10, 60_000)),
    (11, "x" * 30_000),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with the operators' internal column names."""
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return create_df(spark, "doc_id bigint, text string", rows).select(
        "*", *extra_columns
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode_with_reference_tokenizer(path: str, text: str | None) -> list[int]:
    return library(path).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
