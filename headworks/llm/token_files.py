"""Write and read a tokenised corpus as binary files of patched frame-of-reference (PFOR) blocks.

A ``.pfor`` file contains the blocks (see :mod:`headworks.llm.pfor`), an index of block byte offsets, a document
table, and a footer. The index allows any range of token ids to be fetched in a single read.

Tasks write directly to the output directory using unique file names. The ``manifest`` table is written last and
lists the committed files, so orphan files from failed or retried tasks are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from headworks.llm.arrays import iter_row_chunks, lengths_to_offsets, to_binary
from headworks.llm.pfor import BLOCK_IDS, decode_blocks, encode_blocks
from headworks.llm.tasks import bounded_slices, select_id_and_text, map_batches
from headworks.llm.tokens import (
    ID_TYPE,
    broadcast_tokenizer,
    library_encoder,
    range_partition_and_sort,
    exclusive_prefix_sum,
)
from headworks.sources.files import Location

MANIFEST = "manifest"
_MAGIC = b"HWPFOR01"
_BLOCK_START = np.dtype("<i8")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_FOOTER = np.dtype(
    [("index_at", "<i8"), ("n_blocks", "<i8"), ("n_documents", "<i8"), ("magic", "S8")]
)
_IDS_PER_READ = 1 << 20


def _resolve_path(base_uri: str, name: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(f"{base_uri}/{name}", safe=":/@"))


def _write_file(
    sink: pa.NativeFile,
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
    percentile: float,
) -> np.ndarray:
    """Write ``(documents, ids)`` chunks to a single file and return its document table."""
    tables = []
    block_sizes = []
    pending = np.zeros(0, ID_TYPE)

    def write_blocks(ids: np.ndarray) -> None:
        if len(ids):
            data, sizes = encode_blocks(ids, percentile)
            sink.write(data)
            block_sizes.append(sizes)

    for documents, ids in chunks:
        tables.append(documents)
        pending = np.concatenate([pending, ids])
        full_blocks, pending = np.split(
            pending, [len(pending) - len(pending) % BLOCK_IDS]
        )
        write_blocks(full_blocks)
    write_blocks(pending)

    index = lengths_to_offsets(np.concatenate(block_sizes)).astype(_BLOCK_START)
    documents = np.concatenate(tables)
    footer = np.array((index[-1], len(index) - 1, len(documents), _MAGIC), _FOOTER)
    for section in (index, documents, footer):
        sink.write(section.tobytes())
    return documents


class TokenFile:
    """Random-access reader for an open ``.pfor`` file, usable from both Spark tasks and data loaders."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - _FOOTER.itemsize
        if (
            footer_offset < 0
            or (footer := self._read(footer_offset, _FOOTER, 1)[0])["magic"] != _MAGIC
        ):
            raise ValueError("This is not a complete token file")
        self.block_starts = self._read(
            footer["index_at"], _BLOCK_START, footer["n_blocks"] + 1
        )
        self.documents = self._read(
            footer["index_at"] + self.block_starts.nbytes,
            _DOCUMENT,
            footer["n_documents"],
        )
        self.document_offsets = lengths_to_offsets(self.documents["n_tokens"])

    def _read(self, offset: int, dtype: np.dtype, count: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(int(count) * dtype.itemsize, int(offset)), dtype
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start < stop <= self.document_offsets[-1]:
            raise IndexError(f"The file has no ids from {start} to {stop}")
        first_block, n_skipped = divmod(start, BLOCK_IDS)
        bounds = self.block_starts[first_block : (stop - 1) // BLOCK_IDS + 2]
        data = self._read(bounds[0], np.dtype(np.uint8), bounds[-1] - bounds[0])
        return decode_blocks(data, bounds[:-1] - bounds[0])[
            n_skipped : n_skipped + stop - start
        ]


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int = 0,
    percentile: float = 90,
    ids_per_file: int = 1 << 27,
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, write them in ``doc_id`` order, and return the manifest.

    A block's bit width covers ``percentile`` percent of its ids. A task rolls over to a new file after about
    ``ids_per_file`` ids. Null or empty text is stored as just ``end_id``, null document ids sort first, and duplicate
    rows are preserved. Empty input produces an empty manifest. Raises ``FileExistsError`` if a manifest already exists.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("percentile must be between 0 and 100")
    spark = docs.sparkSession
    target = Location(docs.sparkSession, output_dir)
    if (target / MANIFEST).exists():
        raise FileExistsError(f"{output_dir} already holds token files")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    base_uri = target.absolute()

    def iter_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encode = library_encoder(tokenizer.value)
        token_offset = 0
        for batch in (
            input_batch[rows]
            for input_batch in batches
            for rows in bounded_slices(input_batch["text"])
        ):
            ids, offsets = encode(batch["text"], end_id)
            columns = [
                batch["doc_id"].fill_null(0),
                batch["doc_id"].is_valid(),
                np.diff(offsets),
            ]
            yield (batch["part"][0].as_py(), token_offset // ids_per_file), (
                np.rec.fromarrays(columns, _DOCUMENT),
                ids,
            )
            token_offset += len(ids)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (partition_id, file_index), chunks in groupby(
            iter_file_chunks(batches), key=lambda chunk: chunk[0]
        ):
            name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.pfor"
            file_system, path = _resolve_path(base_uri, name)
            file_system.create_dir(path.rpartition("/")[0])
            with file_system.open_output_stream(path) as sink:
                documents = _write_file(
                    sink, (chunk for _, chunk in chunks), percentile
                )
                stats = {
                    "n_documents": len(documents),
                    "n_tokens": documents["n_tokens"].sum(),
                    "n_bytes": sink.tell(),
                }
            yield pa.RecordBatch.from_pylist(
                [{"part": partition_id, "number": file_index, "file": name, **stats}]
            )

    schema = "part long, number long, file string, n_documents long, n_tokens long, n_bytes long"
    files = map_batches(
        range_partition_and_sort(select_id_and_text(docs), "doc_id"),
        write_partition,
        schema,
    )
    manifest = files.withColumn(
        "start", exclusive_prefix_sum("n_tokens", "part", "number")
    ).drop("part", "number")
    manifest.write.mode("errorifexists").parquet((target / MANIFEST).path)
    return spark.read.parquet((target / MANIFEST).path)


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    source = Location(spark, input_dir)
    base_uri = source.absolute()

    def read_file(name: str, file_start: int) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_path(base_uri, name)
        with file_system.open_input_file(path) as input_file:
            token_file = TokenFile(input_file)
            for start, stop in iter_row_chunks(
                token_file.document_offsets, _IDS_PER_READ
            ):
                documents, offsets = (
                    token_file.documents[start:stop],
                    token_file.document_offsets[start : stop + 1],
                )
                doc_ids = pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                )
                ids = to_binary(
                    token_file.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                span_cols = {
                    "start": file_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch({"doc_id": doc_ids, **span_cols, "ids": ids})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from read_file(entry["file"], entry["start"])

    manifest = spark.read.parquet((source / MANIFEST).path).select("file", "start")
    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return map_batches(
        partitioned_manifest,
        read_files,
        "doc_id long, start long, n_tokens long, ids binary",
    )
