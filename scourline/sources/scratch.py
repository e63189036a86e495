"""Checkpointing, staging and caching of intermediate results, resilient to executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from scourline.session import is_local
from scourline.sources import paths

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_session_config_lock = threading.Lock()
_current_scratch: ContextVar[Scratch | None] = ContextVar(
    "innermost_scratch", default=None
)
_open_scratch_counts: Counter[SparkSession] = Counter()
_overridden_settings: dict[SparkSession, list[str]] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions may leave it unset."""
    sc = spark.sparkContext
    with _session_config_lock:
        checkpoint_dir = (
            spark.conf.get(_CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not is_local(spark):
                raise ValueError(
                    f"Set {_CHECKPOINT_DIR_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = create_local_temp_dir()
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_local_temp_dir() -> str:
    """Create a local temporary directory that is deleted on process exit. For local sessions only."""
    temp_dir = tempfile.mkdtemp(prefix="scourline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/scourline/{prefix}-{uuid.uuid4().hex}"


def checkpoint_eagerly(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to Parquet and read it back.

    Unlike a checkpoint, the staged copy has a known size and supports column pruning, which suits iterative
    algorithms and data that is joined or read repeatedly. It is deleted when the enclosing ``Scratch`` block exits.
    """
    return _stage_for(_current_scratch.get(), df)


class Scratch:
    """Context manager that deletes the data staged within it on exit, except results staged with ``keep``.

    Unless the session already configures these settings, it also enables shuffle file cleanup after each query, so
    disk usage is bounded by a job's largest step, and limits the size of the Arrow batches sent to Python.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Scratch:
        self._outer = _current_scratch.get()
        _current_scratch.set(self)
        with _session_config_lock:
            if not _open_scratch_counts[self._spark]:
                unset_keys = [
                    key
                    for key in _LOW_FOOTPRINT_SETTINGS
                    if self._spark.conf.get(key, None) is None
                ]
                _overridden_settings[self._spark] = unset_keys
                for key in unset_keys:
                    self._spark.conf.set(key, _LOW_FOOTPRINT_SETTINGS[key])
            _open_scratch_counts[self._spark] += 1
        return self

    def __exit__(self, *exc_info) -> None:
        _current_scratch.set(self._outer)
        with _session_config_lock:
            _open_scratch_counts[self._spark] -= 1
            if not _open_scratch_counts[self._spark]:
                del _open_scratch_counts[self._spark]
                for key in _overridden_settings.pop(self._spark):
                    self._spark.conf.unset(key)
        self.release(*self.folders)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame in this scope and read it back. The result is valid until released."""
        return _stage_for(self, df)

    def keep(self, df: DataFrame) -> DataFrame:
        """Stage a result that outlives this scope. The enclosing scope, if any, owns it."""
        return _stage_for(self._outer, df)

    def release(self, *staged_dfs: DataFrame) -> None:
        """Delete staged data that is no longer needed. DataFrames not staged in this scope are ignored."""
        for df in staged_dfs:
            if df in self.folders:
                file_system, hadoop_path = paths.resolve_hadoop_path(
                    self._spark, self.folders.pop(df)
                )
                file_system.delete(hadoop_path, True)


def _stage_for(owner: Scratch | None, df: DataFrame) -> DataFrame:
    staging_dir = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(staging_dir)
    staged_df = df.sparkSession.read.schema(df.schema).parquet(staging_dir)
    if owner:
        owner.folders[staged_df] = staging_dir
    return staged_df


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame while it is written to multiple sinks. Blocks lost with an executor are recomputed."""
    # Unless this setting is enabled when persist() is called, Spark does not coalesce small shuffle partitions
    # in the cached plan, and each sink would write one file per partition.
    conf = df.sparkSession.conf
    with _session_config_lock:
        previous_value = conf.get(_COALESCE_CACHED_SETTING)
        conf.set(_COALESCE_CACHED_SETTING, "true")
        try:
            df.persist()
        finally:
            conf.set(_COALESCE_CACHED_SETTING, previous_value)
    try:
        yield df
    finally:
        df.unpersist()
