"""Byte-pair encoding and decoding as streaming transducers whose memory use does not grow with the input.

Later input can change earlier tokens, but only through a chain of merges of increasing rank, each of which reaches
one token further back. The longest such chain in the merge list is an upper bound on the required lookahead (see
Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Tokens that end further back are stable and are
emitted immediately.

Merging and decoding are implemented here. The ``tokenizers`` library only supplies the vocabulary's normaliser and
pre-tokenizer, so that both steps match the library on every code point.
"""

from __future__ import annotations

import codecs
import json
import re
import sys
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length
from tokenizers import Tokenizer

from headworks.llm.arrays import from_binary, to_binary
from headworks.llm.tasks import batch_udf, select_id_and_text, kept_for_stage
from headworks.llm.tokens import (
    BYTE_SYMBOLS,
    ID_TYPE,
    CorpusEncoder,
    broadcast_tokenizer,
    pack_ids,
    splits_at_words,
)

WINDOW = 1024
# Maximum characters of context the pre-tokenizer needs to find the end of a word or to resume mid-word.
_SPLIT_CONTEXT = 4
_NO_MERGE = sys.maxsize
_BYTE_OF = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}


def compute_lookahead_bound(merges: Sequence[tuple[str, str]]) -> int:
    """Return the maximum number of trailing bytes of a partial word whose tokens later input can still change.

    ``reach[token]`` is the furthest a change can have propagated when that token is at its left boundary. A merge with
    the token as its right operand extends the boundary over its left operand, whether it is applied or blocked.
    """
    token_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
    reach: dict[str, int] = {}
    for rank, (left, right) in enumerate(merges):
        if max(token_ranks.get(left, -1), token_ranks.get(right, -1)) > rank:
            raise ValueError(
                f"Merge {rank} uses a token that a later merge makes, so no lookahead is certain"
            )
        reach[left] = max(reach.get(left, 0), reach.get(right, 0) + len(left))
        reach[left + right] = max(reach.get(left + right, 0), reach[left])
    return max(reach.values(), default=0)


class Vocabulary:
    """A parsed byte-level BPE tokenizer file, with an optional end-of-word suffix."""

    def __init__(self, tokenizer_json: str):
        self.spec = json.loads(tokenizer_json)
        model = self.spec.pop("model")
        added_tokens = self.spec["added_tokens"]
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported_options += [
            self.spec["normalizer"] and token["normalized"] for token in added_tokens
        ]
        if (
            model["type"] != "BPE"
            or any(unsupported_options)
            or not splits_at_words(self.spec)
        ):
            raise ValueError(
                "Only plain byte-level BPE that splits at words can be streamed"
            )
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        ]
        self.lookahead = compute_lookahead_bound(merges)
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.longest_special = max(map(len, self.special_ids), default=1)

        tokenizer = Tokenizer.from_str(
            json.dumps(
                {**self.spec, "model": {"type": "BPE", "vocab": {}, "merges": []}}
            )
        )
        self.normalize = (
            tokenizer.normalizer.normalize_str if self.spec["normalizer"] else str
        )
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def merge(self, tokens: list[str]) -> list[str]:
        """Merge adjacent tokens in place, lowest rank first and leftmost on ties, until no merge applies."""
        get_rank = self.ranks.get
        ranks = [get_rank(pair, _NO_MERGE) for pair in zip(tokens, tokens[1:])]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(min_rank)
            merged = tokens[i] = tokens[i] + tokens.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank((tokens[i - 1], merged), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank((merged, tokens[i + 1]), _NO_MERGE)
        return tokens


def _may_compose_with_previous(character: str) -> bool:
    """Check for a combining mark or Hangul vowel/final jamo, which may compose with the preceding character."""
    return (
        unicodedata.category(character)[0] == "M" or 0x1161 <= ord(character) <= 0x11C2
    )


class StreamEncoder:
    """Incrementally encodes text chunks of any size, producing the same token ids as encoding the whole text.

    Each of the four stages buffers a bounded suffix: a possible special token prefix, the last character with its
    combining marks, the last characters of a partial word, and the bytes within the lookahead. Only a contiguous run
    of combining marks is buffered in full, since normalisation may reorder it.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._unmatched = self._unnormalized = self._unsplit = self._unmerged = ""
        self._emitted: list[int] = []

    @property
    def held_back(self) -> int:
        """The number of characters and bytes buffered but not yet emitted."""
        return sum(
            map(
                len,
                (self._unmatched, self._unnormalized, self._unsplit, self._unmerged),
            )
        )

    def feed(self, text: str, final: bool = False) -> list[int]:
        """Encode a chunk and return the newly stable ids. ``final`` flushes all buffers and resets the encoder."""
        self._emitted = []
        for start in range(0, len(text) or 1, WINDOW):
            self._match_specials(
                text[start : start + WINDOW], final and start + WINDOW >= len(text)
            )
        return self._emitted

    def _match_specials(self, text: str, final: bool) -> None:
        *segments, tail = self._vocabulary.special_pattern.split(self._unmatched + text)
        for i in range(0, len(segments), 2):
            self._normalize(segments[i], True)
            self._emitted.append(self._vocabulary.special_ids[segments[i + 1]])
        cutoff = (
            len(tail)
            if final
            else max(len(tail) - self._vocabulary.longest_special + 1, 0)
        )
        self._unmatched = tail[cutoff:]
        self._normalize(tail[:cutoff], final)

    def _normalize(self, text: str, final: bool) -> None:
        n_buffered, text = len(self._unnormalized), self._unnormalized + text
        cutoff = len(text)
        if not final:
            cutoff = next(
                (
                    i
                    for i in reversed(range(n_buffered, cutoff))
                    if not _may_compose_with_previous(text[i])
                ),
                0,
            )
        self._unnormalized = text[cutoff:]
        self._split(self._vocabulary.normalize(text[:cutoff]), final)

    def _split(self, text: str, final: bool) -> None:
        text, self._unsplit = self._unsplit + text, ""
        stable_end = len(text) if final else len(text) - _SPLIT_CONTEXT
        for word, (start, end) in self._vocabulary.split(text):
            if end <= stable_end:
                self._end_word(word)
                continue
            cutoff = max(end - _SPLIT_CONTEXT, start)
            self._extend_word(word[: len(text[start:cutoff].encode())])
            self._unsplit = text[cutoff:]
            return

    def _extend_word(self, symbols: str) -> None:
        word, consumed = self._unmerged + symbols, 0
        stable_end = len(word) - self._vocabulary.lookahead
        for token in self._vocabulary.merge(list(word)) if stable_end > 0 else ():
            if consumed + len(token) > stable_end:
                break
            self._emitted.append(self._vocabulary.ids[token])
            consumed += len(token)
        self._unmerged = word[consumed:]

    def _end_word(self, symbols: str) -> None:
        tokens, self._unmerged = list(self._unmerged + symbols), ""
        tokens[-1] += self._vocabulary.word_end
        self._emitted += map(
            self._vocabulary.ids.__getitem__, self._vocabulary.merge(tokens)
        )


class StreamDecoder:
    """Incrementally decodes chunks of token ids, buffering at most three bytes of an incomplete UTF-8 character.

    Decoding follows the tokenizer file. If the file defines no decoder, the raw token strings are joined with spaces;
    ``readable`` returns the decoded text instead, with a space for each end-of-word suffix. Unknown ids are skipped,
    and invalid UTF-8 sequences are replaced with U+FFFD.
    """

    def __init__(self, tokenizer_json: str, readable: bool = False):
        spec = json.loads(tokenizer_json)
        if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError("Only byte-level vocabularies can be decoded")
        word_suffix = spec["model"].get("end_of_word_suffix") if readable else None
        self._separator = b"" if readable or spec["decoder"] else b" "

        def to_bytes(token: str) -> bytes:
            if self._separator or not all(symbol in _BYTE_OF for symbol in token):
                return self._separator + token.encode()
            if word_suffix and token.endswith(word_suffix):
                return to_bytes(token.removesuffix(word_suffix)) + b" "
            return bytes(_BYTE_OF[symbol] for symbol in token)

        token_to_id = spec["model"]["vocab"] | {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in token_to_id.items()
        }
        # The last entry is a sentinel for all ids beyond the vocabulary.
        self._bytes = np.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            object,
        )
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")
        self._at_start = True

    def feed(self, ids: Sequence[int], final: bool = False) -> str:
        """Decode a chunk and return the completed characters. ``final`` flushes the buffer and resets the decoder."""
        data = b"".join(self._bytes.take(ids, mode="clip").tolist())
        if data and self._at_start:
            data, self._at_start = data.removeprefix(self._separator), False
        self._at_start |= final
        return self._characters.decode(data, final)

    def decode(self, ids: Sequence[int]) -> str:
        self._characters.reset()
        self._at_start = True
        starts = range(0, len(ids), WINDOW)
        return "".join(
            [
                self.feed(ids[start : start + WINDOW], start == starts[-1])
                for start in starts
            ]
        )


@kept_for_stage
def _worker_encoder(tokenizer_json: str) -> CorpusEncoder:
    vocabulary = Vocabulary(tokenizer_json)

    def encode(texts: list[str]) -> list[bytes]:
        encoder = StreamEncoder(vocabulary)
        return [pack_ids(encoder.feed(text, final=True)) for text in texts]

    return CorpusEncoder(vocabulary.spec, encode)


@kept_for_stage
def _worker_decoder(tokenizer_json: str, readable: bool) -> StreamDecoder:
    return StreamDecoder(tokenizer_json, readable)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` for each row, without a shuffle. Null or empty text yields no ids.

    The ids match those of the ``tokenizers`` library without added special tokens, truncation or padding.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    Vocabulary(
        tokenizer.value
    )  # Fail fast on an unsupported tokenizer file, before any task starts.

    def encode(texts: pa.Array) -> pa.Array:
        return to_binary(*_worker_encoder(tokenizer.value)(texts))

    ids = batch_udf(docs.sparkSession, encode, "binary")("text")
    n_tokens = (length("ids") / ID_TYPE.itemsize).cast("long")
    return (
        select_id_and_text(docs)
        .select("doc_id", ids.alias("ids"))
        .select("doc_id", n_tokens.alias("n_tokens"), "ids")
    )


def decode_documents(
    encoded: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing one. Null ids decode to an empty string."""
    tokenizer = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)

    def decode(packed_ids: pa.Array) -> pa.Array:
        decoder = _worker_decoder(tokenizer.value, readable)
        ids, offsets = from_binary(packed_ids.fill_null(b""), ID_TYPE)
        return pa.array(
            [decoder.decode(token_ids) for token_ids in np.split(ids, offsets[1:-1])],
            pa.string(),
        )

    return encoded.withColumn(
        "text", batch_udf(encoded.sparkSession, decode, "string")("ids")
    )
