"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tallyflow.sources.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_tracked_paths: ContextVar[list[str] | None] = ContextVar(
    "recorded_steps", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tallyflow-')}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, namespaced by application ID."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/tallyflow-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table in the shared directory and read it back.

    This truncates lineage, gives Spark accurate size statistics so it broadcasts the data only
    when it is small, and enables column pruning downstream. The table is deleted when the
    `ScratchTables` tracking it is cleaned up, or at interpreter exit if it is untracked.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    if (tracked_paths := _tracked_paths.get()) is not None:
        tracked_paths.append(path)
    else:
        atexit.register(_remove_if_reachable, HadoopFileSystem(spark, path), path)
    return spark.read.schema(rows.schema).parquet(path)


def _remove_if_reachable(files: HadoopFileSystem, folder: str) -> None:
    """Delete a directory on a best-effort basis, since the JVM or file system may be unavailable at exit."""
    with suppress(Py4JError, OSError):
        files.remove(folder)


class ScratchTables:
    """Tracks the tables written by `materialize` during a unit of work so they can be deleted afterwards."""

    def __init__(self):
        self._folders: list[str] = []

    @contextmanager
    def recording(self) -> Iterator[None]:
        """Track the tables that the current thread materializes within this context."""
        token = _tracked_paths.set(self._folders)
        try:
            yield
        finally:
            _tracked_paths.reset(token)

    def remove(self, spark: SparkSession) -> None:
        while self._folders:
            path = self._folders.pop()
            HadoopFileSystem(spark, path).remove(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized within this context on exit. Results must be saved before then."""
    scratch_tables = ScratchTables()
    try:
        with scratch_tables.recording():
            yield
    finally:
        scratch_tables.remove(spark)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
