"""Scratch storage for intermediate tables, its cleanup, and DataFrame size estimation."""

import re
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from filmloom.session import temporary_settings

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
CODEC_CONFIG_KEY = "spark.sql.parquet.compression.codec"
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_offered_folders: list[TemporaryDirectory] = []
_scope_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "paths_of_scope", default=None
)


def set_local_fallback_dir(temp_dir: TemporaryDirectory) -> None:
    """Register ``temp_dir`` as the fallback for local-mode sessions with no shared directory."""
    _offered_folders.append(temp_dir)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if _offered_folders and re.fullmatch(r"local(\[.*\])?", sc.master):
        return f"file:{Path(_offered_folders[0].name).as_posix()}"
    raise RuntimeError(
        f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
    )


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory, deleted when the current scope exits."""
    path = f"{get_shared_dir(spark)}/filmloom/{name}-{uuid.uuid4().hex}"
    if (scope_paths := _scope_scratch_paths.get()) is not None:
        scope_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch paths created inside the block on exit, even if it raises.

    DataFrames built inside the block must be written or consumed before it exits.
    """
    scope_paths = []
    reset_token = _scope_scratch_paths.set(scope_paths)
    try:
        yield
    finally:
        _scope_scratch_paths.reset(reset_token)
        _cleanup_scratch(spark, scope_paths)


def release(*dfs: DataFrame) -> None:
    """Delete tables materialized by the current scope before it exits. Others are ignored."""
    for df in dfs:
        dir_names = {file.split("/")[-2] for file in df.inputFiles()[:1]}
        own_paths = [
            path
            for path in _scope_scratch_paths.get() or ()
            if path.split("/")[-1] in dir_names
        ]
        _cleanup_scratch(df.sparkSession, own_paths)


def _cleanup_scratch(spark: SparkSession, own_paths: list[str]) -> None:
    for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), own_paths):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def in_scratch_scope(job: Callable) -> Callable:
    """Decorate a job to run inside a scratch scope.

    The job must write its own output and take a SparkSession or DataFrame as its first argument.
    """

    @wraps(job)
    def wrapper(source: SparkSession | DataFrame, *args, **kwargs):
        with scratch_scope(
            source if isinstance(source, SparkSession) else source.sparkSession
        ):
            return job(source, *args, **kwargs)

    return wrapper


def with_default_compression(job: Callable) -> Callable:
    """Decorate a job to write Parquet with Zstandard, unless its session configures a codec."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with temporary_settings(
            spark, {CODEC_CONFIG_KEY: spark.conf.get(CODEC_CONFIG_KEY, "zstd")}
        ):
            return job(spark, *args, **kwargs)

    return wrapper


def frees_its_steps(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame job to materialize its result and delete its intermediate tables."""

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(df.sparkSession, "result")
        with scratch_scope(df.sparkSession):
            return _write_and_read(job(df, *args, **kwargs), path)

    return wrapper


class _ShuffleCleanupContext:
    """Reference-counted context that enables a session's shuffle cleanup while any thread is in it."""

    def __init__(self):
        self._lock = threading.Lock()
        self._blocks = Counter()
        self._undo = {}

    @contextmanager
    def __call__(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            if not self._blocks[spark]:
                self._undo[spark] = ExitStack()
                self._undo[spark].enter_context(
                    temporary_settings(spark, SHUFFLE_CLEANUP_SETTINGS)
                )
            self._blocks[spark] += 1
        try:
            yield
        finally:
            with self._lock:
                self._blocks[spark] -= 1
                if not self._blocks[spark]:
                    del self._blocks[spark]
                    self._undo.pop(spark).close()


# In this context, shuffle files are deleted when a write finishes instead of at garbage collection.
shuffle_cleanup = _ShuffleCleanupContext()


def materialize(
    df: DataFrame, compression: str | None = None, **options: object
) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back.

    This truncates the lineage and survives executor loss. Downstream steps also get column
    pruning, and Spark plans their joins from the actual size. ``options`` are passed to the writer.
    """
    return _write_and_read(
        df, new_scratch_path(df.sparkSession, "step"), compression, **options
    )


def _write_and_read(
    df: DataFrame, path: str, compression: str | None = None, **options: object
) -> DataFrame:
    with shuffle_cleanup(df.sparkSession):
        df.write.options(**options).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count, computed in the same pass."""
    observation = Observation()
    return (
        materialize(df.observe(observation, expr("count(1) AS rows"))),
        observation.get["rows"],
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is the total size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``, so fits in one task."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold
