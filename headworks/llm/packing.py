"""Pack documents into training sequences so that adjacent documents cover similar topics.

Each document's hashed word counts are projected to a few dimensions and mapped to a Hilbert curve key. A single
range sort orders the corpus by key, and the resulting token stream is split every ``sequence_length`` tokens.
Only the final sequence needs padding, and the result does not depend on the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
)

from headworks.llm.arrays import row_sums, to_binary
from headworks.llm.tasks import (
    batch_udf,
    bounded_slices,
    select_id_and_text,
    map_batches,
)
from headworks.llm.texts import TextBatch
from headworks.llm.tokens import (
    ID_TYPE,
    broadcast_tokenizer,
    library_encoder,
    range_partition_and_sort,
    exclusive_prefix_sum,
)
from headworks.session import materialize

_WORD_BUCKET_BITS = 16


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates, which must be below ``2 ** bits``.

    This is a vectorised implementation of J. Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = ((axis >> bit) & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((axis >> bit) & 1)
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift  # Convert Gray code to binary.
    return keys


@cache
def _projection(dimensions: int, seed: int) -> np.ndarray:
    return np.random.RandomState(seed).standard_normal(
        (dimensions, 1 << _WORD_BUCKET_BITS)
    )


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert curve through a random projection, with ``2 ** bits`` cells along each of its ``dimensions``."""

    dimensions: int = 6
    bits: int = 10
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.dimensions * self.bits < 64:
            raise ValueError("A key must have between 1 and 63 bits")

    def keys(self, texts: pa.Array) -> pa.Array:
        """Compute Hilbert keys from L2-normalised word count projections. Texts without words map to the centre."""
        batch = TextBatch(texts)
        buckets = (batch.lower_word_hashes >> np.uint64(64 - _WORD_BUCKET_BITS)).view(
            np.int64
        )
        axes = _projection(self.dimensions, self.seed)
        points = np.stack(
            [row_sums(axis.take(buckets), batch.words.offsets) for axis in axes], axis=1
        )
        unit_vectors = points / np.maximum(
            np.linalg.norm(points, axis=1, keepdims=True), 1e-12
        )
        cells = np.rint((unit_vectors + 1) / 2 * ((1 << self.bits) - 1))
        return pa.array(hilbert_keys(cells, self.bits))


def _token_stream(
    docs: DataFrame, tokenizer_path: str, end_id: int, curve: HilbertCurve
) -> DataFrame:
    """Return each document's token ids and its start ``position`` in the global token stream, sorted by curve key."""
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(tokenizer.value)
        batch_offset = 0
        for batch in (
            full_batch[rows]
            for full_batch in batches
            for rows in bounded_slices(full_batch["text"])
        ):
            ids, offsets = encode(batch["text"], end_id)
            columns = {name: batch[name] for name in ("doc_id", "curve_key", "part")}
            token_spans = {
                "in_part": batch_offset + offsets[:-1],
                "doc_tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                {**columns, **token_spans, "ids": to_binary(ids, offsets)}
            )
            batch_offset += len(ids)

    # Sort before tokenizing, because text is smaller to shuffle than its token ids.
    keyed = select_id_and_text(docs).withColumn(
        "curve_key", batch_udf(spark, curve.keys, "long")("text")
    )
    schema = "doc_id long, curve_key long, part int, in_part long, doc_tokens long, ids binary"
    stream = materialize(
        map_batches(
            range_partition_and_sort(keyed, "curve_key", "doc_id"),
            tokenize_partition,
            schema,
        ),
        "zstd",
    )
    partition_sizes = stream.groupBy("part").agg(F.sum("doc_tokens").alias("size"))
    # Small enough to broadcast: one row per shuffle partition.
    starts = broadcast(
        partition_sizes.select(
            "part", exclusive_prefix_sum("size", "part").alias("part_start")
        )
    )
    return stream.join(starts, "part").withColumn(
        "position", col("part_start") + col("in_part")
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    end_id: int = 0,
    curve: HilbertCurve = HilbertCurve(),
) -> DataFrame:
    """Split documents, each terminated by ``end_id``, into chunks that fill sequences in curve order.

    Returns one row per chunk: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    ``sequence_id`` and ``offset`` in that sequence, the ``curve_key`` and the ``ids``. A null or empty text yields only
    ``end_id``, and a long one spans several sequences. Ties are broken by ``doc_id``, nulls first, which also spreads
    large groups of duplicates across tasks. Duplicate rows are packed once per occurrence.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    position = col("position")
    doc_tokens = col("doc_tokens")
    first, last = (
        call_function("div", pos, lit(sequence_length))
        for pos in (position, position + doc_tokens - 1)
    )
    sequence_start = col("sequence_id") * sequence_length
    start = greatest(sequence_start - position, lit(0))
    length = least(sequence_start + sequence_length - position, doc_tokens) - start
    first_byte, n_bytes = (
        (count * ID_TYPE.itemsize).cast("int") for count in (start, length)
    )
    stream = _token_stream(docs, tokenizer_path, end_id, curve)
    return stream.withColumn("sequence_id", explode(sequence(first, last))).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (position + start - sequence_start).alias("offset"),
        "curve_key",
        substring("ids", first_byte + 1, n_bytes).alias("ids"),
    )


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its padded ``ids``, unpadded token count and document boundaries."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded = rpad(
        ids,
        sequence_length * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    boundaries = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return sequences.select("sequence_id", "n_tokens", *boundaries, padded.alias("ids"))
