"""Fast corpus tokenisation, with helpers for concatenating documents in a given order.

A small set of words accounts for most of any text. Texts are therefore split at boundaries where the tokenizer would
split them anyway, each distinct fragment is encoded once, and the token ids are reassembled with array operations.
"""

from __future__ import annotations

import codecs
import json
import os
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import compress
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from headworks.llm.arrays import from_binary, to_binary
from headworks.llm.tasks import kept_for_stage, release_free_memory

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_FRAGMENTS = 600_000
_MAX_CACHED_FRAGMENT_BYTES = 48

# Split pattern for word-level vocabularies: contractions, letters, single digits and other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# The second-to-last byte in the UTF-8 encoding of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# Byte-level vocabularies map these bytes to characters starting at U+0100. All other bytes map to themselves.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer JSON file so that executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def splits_at_words(spec: dict) -> bool:
    """Return whether the tokenizer is known to split wherever whitespace or punctuation follows a word."""
    normalizer = spec["normalizer"] or {"normalizers": []}
    pre_tokenizer = spec["pre_tokenizer"] or {}
    *split_steps, last_step = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and split_steps == ([] if last_step.get("use_regex", True) else [_WORD_SPLIT])
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"].split() != [token["content"]]
            for token in spec["added_tokens"]
        )
    )


def pack_ids(ids: Sequence[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _byte_mask(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), [ord(character) for character in characters])


class CorpusEncoder:
    """Caching encoder that matches the output of ``encode`` on full texts, but calls it only on uncached fragments.

    ``encode`` maps a list of texts to their packed token ids. For an unrecognised tokenizer type, each text is
    treated as a single fragment.
    """

    def __init__(self, spec: dict, encode: Callable[[list[str]], Iterable[bytes]]):
        added_token_chars = set(
            "".join(token["content"] for token in spec["added_tokens"])
        )
        boundary_chars = set(" \n" + string.punctuation) - added_token_chars
        self._opens_fragment = _byte_mask(
            boundary_chars if splits_at_words(spec) else ""
        ).tobytes()
        self._is_alphanumeric = _byte_mask(string.ascii_letters + string.digits)
        self._encode = encode
        # Cache fragments and ids in flat arrays, which use far less memory than Python objects.
        self._remembered = pa.array([], pa.binary())
        self._remembered_ids = pa.array([], pa.large_binary())

    def __call__(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. If given, ``end_id`` is appended to every text."""
        data, text_offsets = from_binary(texts.fill_null(""), np.uint8)
        boundaries = self._cuts(data, text_offsets)
        fragments = to_binary(data, boundaries).dictionary_encode()
        ids, fragment_offsets = from_binary(
            self._look_up(fragments.dictionary).take(fragments.indices), ID_TYPE
        )
        offsets = fragment_offsets[np.searchsorted(boundaries, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets: between texts, at whitespace after non-whitespace, and at punctuation after a word."""
        candidates = (
            np.flatnonzero(
                np.frombuffer(data.tobytes().translate(self._opens_fragment), bool)[2:]
            )
            + 2
        )
        prev_bytes = data[candidates - 1]
        after_space = (prev_bytes <= 0x20) | (
            (prev_bytes >= 0x80) & np.isin(data[candidates - 2], _WIDE_SPACE_BYTES)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = np.where(
            data[candidates] <= 0x20, ~after_space, self._is_alphanumeric[prev_bytes]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct fragments, encoding any cache misses."""
        if (count := len(self._remembered)) > MAX_REMEMBERED_FRAGMENTS:
            # Common words are cached first, so the newer half is cheaper to evict.
            self._remembered, self._remembered_ids = (
                self._remembered[: count // 2],
                self._remembered_ids[: count // 2],
            )
        indices = pc.index_in(self._remembered, value_set=fragments)
        hit_indices = indices.drop_null().to_numpy()
        cached_ids = self._remembered_ids.filter(indices.is_valid())
        miss_indices = np.delete(np.arange(len(fragments)), hit_indices)
        misses = fragments.take(miss_indices)
        new_ids = pa.array(
            self._encode([fragment.decode() for fragment in misses.to_numpy(False)]),
            pa.large_binary(),
        )
        is_cacheable = pc.less_equal(
            pc.binary_length(misses), _MAX_CACHED_FRAGMENT_BYTES
        )
        self._remembered = pa.concat_arrays(
            [self._remembered, misses.filter(is_cacheable)]
        )
        self._remembered_ids = pa.concat_arrays(
            [self._remembered_ids, new_ids.filter(is_cacheable)]
        )
        release_free_memory()  # The next arrays will be larger, so they cannot reuse the freed blocks.
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )


class _HuggingFaceEncoder:
    """Encoder backed by the ``tokenizers`` library, without added special tokens, truncation or padding.

    Library overhead dominates when encoding a single word. Words that need no pre-tokenisation are therefore passed
    directly to the BPE model in batches, joined by an extra separator symbol that no merge can cross.
    """

    _TEXTS_PER_CALL = 64

    def __init__(self, spec: dict):
        self._whole = Tokenizer.from_str(
            json.dumps({**spec, "truncation": None, "padding": None})
        )
        self._bare_model = None
        model = spec["model"]
        word_rules = [
            model.get(name)
            for name in (
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ]
        word_rules += [
            spec["normalizer"],
            *(token["content"].isalpha() for token in spec["added_tokens"]),
        ]
        is_byte_bpe = (
            splits_at_words(spec)
            and spec["pre_tokenizer"]["type"] == "ByteLevel"
            and model["type"] == "BPE"
        )
        if is_byte_bpe and not any(word_rules):
            self._parting_id = max(model["vocab"].values()) + 1
            vocabulary = {**model["vocab"], "\0": self._parting_id}
            self._bare_model = Tokenizer.from_str(
                json.dumps({"model": {**model, "vocab": vocabulary}})
            )
            # Byte-level encoding never produces the separator symbol, so both tokenizers can share one model.
            self._whole.model = self._bare_model.model

    def _calls(self, texts: list[str]) -> list[list[str]]:
        return [
            texts[start : start + self._TEXTS_PER_CALL]
            for start in range(0, len(texts), self._TEXTS_PER_CALL)
        ]

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        symbols, raw_ids = "\0" + BYTE_SYMBOLS[1:], []
        for batch in self._calls(words):
            byte_level_text, _ = codecs.charmap_decode(
                "\0".join([*batch, ""]).encode(), "strict", symbols
            )
            raw_ids += self._bare_model.encode_batch_fast(
                [byte_level_text], add_special_tokens=False
            )[0].ids
        ids = np.array(raw_ids, ID_TYPE)
        ends = np.flatnonzero(ids == self._parting_id)
        yield from to_binary(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        ).to_numpy(False)

    def _encode_texts(self, texts: list[str]) -> Iterator[bytes]:
        for batch in self._calls(texts):
            yield from (
                pack_ids(enc.ids)
                for enc in self._whole.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )

    def __call__(self, texts: list[str]) -> list[bytes]:
        word_mask = [
            self._bare_model is not None and text.removeprefix(" ").isalpha()
            for text in texts
        ]
        word_ids = self._encode_words(list(compress(texts, word_mask)))
        text_ids = self._encode_texts(
            [text for text, is_word in zip(texts, word_mask) if not is_word]
        )
        return [next(word_ids if is_word else text_ids) for is_word in word_mask]


@kept_for_stage
def library_encoder(tokenizer_json: str) -> CorpusEncoder:
    """Return this worker's cached encoder, backed by the ``tokenizers`` library."""
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Spark already runs a task on each core.
    spec = json.loads(tokenizer_json)
    encoder = CorpusEncoder(spec, _HuggingFaceEncoder(spec))
    release_free_memory()
    return encoder


def range_partition_and_sort(docs: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition and sort documents, breaking ties by text hash, and add the partition id as ``part``."""
    keys = [*order_by, xxhash64("text")]
    return (
        docs.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("part", spark_partition_id())
    )


def exclusive_prefix_sum(size: str, *order_by: str) -> Column:
    """Sum ``size`` over preceding rows. Runs in a single task, so use it only on per-partition or per-file tables."""
    return F.sum(size).over(
        Window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    ) - col(size)
