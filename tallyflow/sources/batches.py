"""Append-only sinks that write each batch to its own directory exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyflow.sources.files import HadoopFileSystem

# Metadata columns holding each row's batch number and batch size when a DataFrame spans multiple batches.
BATCH_NUMBER, BATCH_SIZE = BATCH_COLUMNS = ("_batch_number", "_batch_size")


@dataclass(frozen=True)
class Batch:
    """A batch from a stream or loader. Batch numbers increase per writer and repeat only on a retry.

    `size` is the row count, if the writer has computed it.
    """

    writer: str
    number: int
    size: int | None = None


@dataclass(frozen=True)
class StagedBatch:
    """A batch written to a staging directory that is hidden from readers."""

    files: HadoopFileSystem
    folder: str
    rows: int


def write_and_count(rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run a write and return the number of rows written, without a second pass over the data."""
    observation = Observation()
    write(rows.observe(observation, F.count(F.lit(1)).alias("rows")))
    return observation.get["rows"]


@contextmanager
def draft_batches(
    rows: DataFrame,
    path: str,
    batches: Sequence[Batch],
    save: Callable[[DataFrame, str, str], None],
) -> Iterator[Iterator[StagedBatch]]:
    """Stage batches of known size for `append_batch` in one job. Uncommitted batches are deleted on exit.

    `save` is called with the DataFrame, a new directory and the partition column.
    """
    fs = HadoopFileSystem(rows.sparkSession, path)
    staging_dir = f"{path}/_draft-{uuid.uuid4().hex}"
    try:
        row_count = write_and_count(
            rows, lambda observed_df: save(observed_df, staging_dir, BATCH_NUMBER)
        )
        if row_count != (expected_count := sum(batch.size for batch in batches)):
            raise ValueError(
                f"{row_count} rows were written for batches of {expected_count} rows in all"
            )
        yield (
            StagedBatch(fs, f"{staging_dir}/{BATCH_NUMBER}={batch.number}", batch.size)
            for batch in batches
        )
    finally:
        fs.remove(staging_dir)


def append_batch(
    rows: DataFrame | StagedBatch,
    path: str,
    batch: Batch,
    save: Callable[[DataFrame, str], None],
) -> int:
    """Idempotently write a batch to its own directory under `path` and return the number of rows added.

    The batch is staged in a hidden directory and then renamed, so it becomes visible atomically.
    """
    batch_dir = f"{path}/batch={batch.writer}-{batch.number:012d}"
    if isinstance(rows, StagedBatch):
        return rows.rows if rows.files.claim(rows.folder, batch_dir) else 0
    fs = HadoopFileSystem(rows.sparkSession, path)
    if fs.exists(batch_dir):
        return 0
    staging_dir = f"{path}/_draft-{uuid.uuid4().hex}"
    row_count = write_and_count(
        rows, lambda observed_df: save(observed_df, staging_dir)
    )
    if row_count and fs.claim(staging_dir, batch_dir):
        return row_count
    fs.remove(staging_dir)
    return 0


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table stored as plain Parquet. Any Spark job can read `path` directly."""

    path: str
    schema: str

    def __post_init__(self):
        if not self.path:
            raise ValueError("a table needs a path")

    def prepare(
        self, rows: DataFrame, batches: Sequence[Batch]
    ) -> AbstractContextManager[Iterator[StagedBatch]]:
        """Stage rows by their `BATCH_NUMBER` column in one job and yield the staged batches for `append`."""
        typed_df = rows.to(StructType.fromDDL(self.schema).add(BATCH_NUMBER, "long"))
        return draft_batches(typed_df, self.path, batches, _save_parquet)

    def append(self, rows: DataFrame | StagedBatch, batch: Batch) -> int:
        """Append rows and return the number added. An already committed batch is skipped."""
        batch_data = (
            rows
            if isinstance(rows, StagedBatch)
            else rows.to(StructType.fromDDL(self.schema))
        )
        return append_batch(batch_data, self.path, batch, _save_parquet)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all committed rows. Return an empty DataFrame if the table does not exist yet."""
        paths = (
            [self.path] if HadoopFileSystem(spark, self.path).exists(self.path) else []
        )
        return spark.read.schema(self.schema).parquet(*paths, recursiveFileLookup=True)

    def batch_numbers(self, spark: SparkSession) -> list[int]:
        """Return the numbers of batches that added rows, in ascending order, using only a directory listing."""
        names = HadoopFileSystem(spark, self.path).names(self.path)
        return sorted(
            {
                int(name.rpartition("-")[2])
                for name in names
                if name.startswith("batch=")
            }
        )


def _save_parquet(rows: DataFrame, folder: str, *by: str) -> None:
    rows.write.partitionBy(*by).parquet(folder)
