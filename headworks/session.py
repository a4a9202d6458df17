"""SparkSession setup, shared scratch storage and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import ParamSpec, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from headworks.sources.files import Location

P = ParamSpec("P")
T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 10

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording a Python call site for every Column operation dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_dirs_to_clean: ContextVar[list[Location]] = ContextVar("scratch_to_release")


def build_session(
    app_name: str = "headworks", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. The jobs also run on any other session."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def fresh_shared_folder(spark: SparkSession, purpose: str) -> Location:
    """Name an unused folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="headworks-"))
        root = sc.getCheckpointDir()
    return Location(spark, root) / f"headworks-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to shared scratch storage as Parquet and return a DataFrame that reads it back.

    Unlike a cache, the files survive executor loss, later reads benefit from column pruning, and the planner
    has accurate size statistics when it picks a join strategy. The files are deleted when the application or
    the enclosing :func:`releasing_scratch` block exits.
    """
    spark = df.sparkSession
    scratch_dir = fresh_shared_folder(spark, "scratch")
    df.write.mode("errorifexists").parquet(scratch_dir.path, compression=compression)
    scratch_dir.remove_at_exit()
    _scratch_dirs_to_clean.get([]).append(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir.path)


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """On exit, delete the scratch data written by :func:`materialize` in this block. Save any results first."""
    token = _scratch_dirs_to_clean.set(scratch_dirs := [])
    try:
        yield
    finally:
        _scratch_dirs_to_clean.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove_scratch()


def materialized(build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to :func:`materialize` its result and then delete its intermediate scratch data."""

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_context = copy_context()
        with releasing_scratch():
            return outer_context.run(materialize, build(*args, **kwargs))

    return wrapper


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs can use capacity left idle by large ones.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
