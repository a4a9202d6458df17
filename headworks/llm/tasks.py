"""Run Python functions on the executors over Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
import gc
import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct, xxhash64

import headworks
from headworks.llm.arrays import iter_row_chunks, lengths_to_offsets
from headworks.session import fresh_shared_folder

T = TypeVar("T")

BATCH_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_stage_caches = []


def kept_for_stage(build: Callable[..., T]) -> Callable[..., T]:
    """Cache the most recent result for reuse by the worker's later tasks in the same stage.

    Workers outlive a job, so a plain cache would keep a tokenizer in memory through all subsequent operators.
    """
    _stage_caches.append(cached := lru_cache(maxsize=1)(build))
    return cached


def release_free_memory() -> None:
    """Release this process's freed memory pages to the operating system."""
    pa.default_memory_pool().release_unused()
    # glibc retains freed pages in the middle of its heap until malloc_trim is called.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


@lru_cache(maxsize=1)
def _enter_stage(stage_id: int) -> None:
    """Clear this worker's caches from earlier stages and release the memory to the OS. Runs once per stage."""
    if populated_caches := [
        cached for cached in _stage_caches if cached.cache_info().currsize
    ]:
        for cached in populated_caches:
            cached.cache_clear()
        gc.collect()
    release_free_memory()
    # Share the system allocator so that Arrow can reuse pages freed by NumPy.
    pa.set_memory_pool(pa.system_memory_pool())


@cache
def _configure_session(spark: SparkSession) -> None:
    """Ship Headworks to the executors and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(2 * BATCH_BYTES))
    package_dir = Path(headworks.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive that Spark has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    staging_dir = fresh_shared_folder(spark, "code")
    archive_path = staging_dir / f"{staging_dir.name}.zip"
    archive_path.write_bytes(buffer.getvalue())
    staging_dir.remove_at_exit()
    spark.sparkContext.addPyFile(archive_path.absolute())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that operators expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, a hash of the text, and the full ``row``, nested in a struct to avoid name collisions."""
    keys = col("doc_id").cast("long"), xxhash64(col("text").cast("string")).alias(
        "text_key"
    )
    return docs.select(*keys, struct("*").alias("row"))


def bounded_slices(values: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split string or binary values into even slices of about ``max_bytes``. An oversized value gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    n_slices = max(1, round(offsets[-1] / max_bytes))
    return (
        slice(start, stop)
        for start, stop in iter_row_chunks(offsets, int(1.1 * offsets[-1] / n_slices))
    )


def batch_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to one size-bounded slice of string or binary values at a time."""

    def apply_in_slices(values: pa.Array) -> pa.Array:
        _enter_stage(TaskContext.get().stageId())
        return pa.concat_arrays(
            [func(values[rows]) for rows in bounded_slices(values, max_bytes)]
        )

    _configure_session(spark)
    return arrow_udf(apply_in_slices, return_type)


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with this package's session setup and per-stage cache cleanup."""

    def apply_transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _enter_stage(TaskContext.get().stageId())
        return transform(batches)

    _configure_session(df.sparkSession)
    return df.mapInArrow(apply_transform, schema)
