"""Versioned Parquet tables with atomic commits.

Spark's built-in partition overwrite deletes a partition before moving the new files in, so readers
can see an empty partition and a retried batch can be counted twice. Here, each write goes to a new
directory, and a small numbered manifest then records the table's directories and committed batches:

    <path>/write=<id>/<partition column>=<value>/part-*.parquet
    <path>/_versions/<number>.json
    <path>/_latest              version hint, used to find the latest version without a directory listing

Data is never deleted, so a running query keeps reading the snapshot it started with.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Collection, Mapping
from contextlib import suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyflow.session import SMALL_SPLIT_SETTINGS, scoped_settings
from tallyflow.sources.batches import Batch, write_and_count
from tallyflow.sources.files import HadoopFileSystem

_UNPARTITIONED_KEY = ""
_PARTITIONED_WRITE_SETTINGS = {
    # Unlike Spark's default timestamp type, this has file statistics that support predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    # Opening a file has a fixed cost regardless of size, so keep small writes parallel too.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
# Only the DataSource V2 Parquet reader can compute counts from file footers.
_COUNT_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    **SMALL_SPLIT_SETTINGS,
}


class ConcurrentWriteError(RuntimeError):
    """Another writer replaced the same partitions first. The table is intact; retry the job."""


@dataclass(frozen=True)
class VersionedTable:
    """A versioned Parquet table. `partition_by` names a non-null date or integer column in the schema.

    `layout` identifies the partitioning scheme when it is configurable. It is stored in the
    manifest, and opening the table with a different layout raises an error.
    """

    path: str
    schema: str
    partition_by: str | None = None
    layout: str = ""

    def __post_init__(self):
        if not self.path:
            raise ValueError("a table needs a path")

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> VersionedTable | None:
        """Return the table at `path`, or None if it does not exist."""
        _, manifest = _read_latest_state(spark, path)
        return (
            cls(path, manifest["schema"], manifest["partition_by"], manifest["layout"])
            if manifest
            else None
        )

    def version(self, spark: SparkSession) -> TableVersion:
        """Return the latest snapshot, which is empty if the table does not exist yet."""
        version, manifest = _read_latest_state(spark, self.path)
        if manifest.get("layout", self.layout) != self.layout:
            raise ValueError(
                f"{self.path} has the layout {manifest['layout']!r}, not {self.layout!r}"
            )
        return TableVersion(
            spark,
            self,
            version,
            manifest.get("writes", {}),
            manifest.get("batches", {}),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.version(spark).read()

    def append(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append rows and return the number added. An already committed batch is skipped."""
        return self.version(df.sparkSession).replace([], df, batch)

    def overwrite(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Overwrite the entire table with `df` and return the number of rows written."""
        snapshot = self.version(df.sparkSession)
        return snapshot.replace(snapshot.partitions, df, batch)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values in `df`: one short string per day or bucket."""
        if self.partition_by is None:
            return [_UNPARTITIONED_KEY]
        partitions_df = (
            df.select(self.partition_by)
            .distinct()
            .select(F.col(self.partition_by).cast("string"))
        )
        return [row[0] for row in partitions_df.collect()]

    def in_partitions(self, partitions: Collection[str]) -> Column:
        """Return a predicate matching rows in the given partitions."""
        return F.col(self.partition_by).cast("string").isin(list(partitions))

    def folder(self, write_id: str, partition: str = _UNPARTITIONED_KEY) -> str:
        write_dir = f"{self.path}/write={write_id}"
        return (
            f"{write_dir}/{self.partition_by}={partition}" if partition else write_dir
        )


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the write IDs for each partition and the last committed batch for each writer."""

    spark: SparkSession
    table: VersionedTable
    number: int
    writes: Mapping[str, list[str]]
    batches: Mapping[str, int]

    @property
    def partitions(self) -> list[str]:
        return sorted(self.writes)

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= self.batches.get(batch.writer, -1)

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the data directories for the given partitions (all by default)."""
        selected = self.partitions if partitions is None else sorted(set(partitions))
        return [
            self.table.folder(write_id, value)
            for value in selected
            for write_id in self.writes.get(value, ())
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default). Other partitions are pruned before file listing."""
        return self._scan(self.spark, partitions).to(
            StructType.fromDDL(self.table.schema)
        )

    def row_counts(self, partitions: Collection[str]) -> dict[str, int]:
        """Return row counts for the given partitions, omitting empty ones. Only file footers are read."""
        # Use a separate session so these settings do not affect streams sharing the caller's session.
        session = self.spark.newSession()
        partition_col = F.col(self.table.partition_by)
        counts = Counter()
        with scoped_settings(session, _COUNT_PUSHDOWN_SETTINGS):
            dir_counts_df = (
                self._scan(session, partitions).groupBy("write", partition_col).count()
            )
            for value, count in dir_counts_df.select(
                partition_col.cast("string"), "count"
            ).collect():
                counts[value] += count
        return {value: counts[value] for value in partitions if counts[value]}

    def replace(
        self,
        partitions: Collection[str],
        df: DataFrame,
        batch: Batch | None = None,
        write_id_prefix: str = "",
        keep: Column | None = None,
        rebalance: bool = True,
    ) -> int:
        """Replace this snapshot's data in `partitions` with `df` and return the number of rows written.

        Existing rows matching `keep` are copied without a shuffle. Rows appended by other writers since
        this snapshot are preserved, so maintenance can run concurrently with a stream. The new write ID
        starts with `write_id_prefix`. Disable `rebalance` if `df` is already suitably partitioned.
        """
        if self.holds(batch):
            return 0
        df = df.to(StructType.fromDDL(self.table.schema))
        if self.table.partition_by and rebalance:
            # Rebalancing produces one file per small partition and splits large partitions by size.
            df = df.hint("rebalance", self.table.partition_by)
        if keep is not None:
            df = df.unionByName(self.read(partitions).filter(keep))
        write_id = write_id_prefix + uuid.uuid4().hex
        row_count = write_and_count(
            df, lambda observed_df: self._save(observed_df, self.table.folder(write_id))
        )
        fs = HadoopFileSystem(self.spark, self.table.path)
        written_partitions = self._partitions_in(fs, write_id) if row_count else []
        replaced_writes = {
            value: set(self.writes.get(value, ())) for value in partitions
        }
        snapshot = self
        while not snapshot._commit(
            fs, replaced_writes, written_partitions, write_id, batch
        ):
            snapshot = self.table.version(self.spark)
            if snapshot.holds(batch):
                return 0
        return row_count

    def unused_paths(self) -> list[str]:
        """List the data directories and older manifests unreferenced by this snapshot, for a retention job."""
        fs = HadoopFileSystem(self.spark, self.table.path)
        path = self.table.path
        ids = [
            name.removeprefix("write=")
            for name in fs.names(path)
            if name.startswith("write=")
        ]
        dirs = {
            self.table.folder(write_id, value)
            for write_id in ids
            for value in self._partitions_in(fs, write_id)
        }
        manifests = [
            f"{path}/_versions/{name}" for name in fs.names(f"{path}/_versions")
        ]
        old_manifests = [
            manifest
            for manifest in manifests
            if manifest < _version_file(path, self.number)
        ]
        return sorted([*old_manifests, *dirs.difference(self.folders())])

    def _scan(
        self, spark: SparkSession, partitions: Collection[str] | None
    ) -> DataFrame:
        reader = spark.read.schema(f"{self.table.schema}, write string")
        paths = self.folders(partitions)
        if paths:
            reader = reader.option("basePath", self.table.path)
        listing_tasks = str(spark.sparkContext.defaultParallelism)
        with scoped_settings(
            spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks},
        ):
            return reader.parquet(*paths)

    def _save(self, df: DataFrame, path: str) -> None:
        with scoped_settings(
            df.sparkSession,
            _PARTITIONED_WRITE_SETTINGS if self.table.partition_by else {},
        ):
            df.write.parquet(path, partitionBy=self.table.partition_by)

    def _partitions_in(self, fs: HadoopFileSystem, write_id: str) -> list[str]:
        if self.table.partition_by is None:
            return [_UNPARTITIONED_KEY]
        prefix = f"{self.table.partition_by}="
        names = fs.names(self.table.folder(write_id))
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _commit(
        self,
        fs: HadoopFileSystem,
        replaced_writes: Mapping[str, set[str]],
        written_partitions: list[str],
        write_id: str,
        batch: Batch | None,
    ) -> bool:
        """Try to commit the next version. Return False if another writer committed that version first."""
        writes = {value: list(ids) for value, ids in self.writes.items()}
        for value, ids in replaced_writes.items():
            if not ids.issubset(writes.get(value, ())):
                raise ConcurrentWriteError(
                    f"partition {value!r} of {self.table.path} was replaced meanwhile"
                )
            writes[value] = [
                existing_id
                for existing_id in writes.get(value, ())
                if existing_id not in ids
            ]
        for value in written_partitions:
            writes.setdefault(value, []).append(write_id)
        manifest = {
            "schema": self.table.schema,
            "partition_by": self.table.partition_by,
            "layout": self.table.layout,
            "writes": {value: ids for value, ids in writes.items() if ids},
            "batches": (
                {**self.batches, batch.writer: batch.number} if batch else self.batches
            ),
        }
        if not fs.publish_text(
            _version_file(self.table.path, self.number + 1), json.dumps(manifest)
        ):
            return False
        # The version hint is only an optimization, so a write conflict is safe to ignore.
        with suppress(Py4JJavaError):
            fs.write_text(
                f"{self.table.path}/_latest", str(self.number + 1), overwrite=True
            )
        return True


def publish_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the versioned table at `path` with `df` and read it back."""
    schema = ", ".join(f"`{name}` {type_name}" for name, type_name in df.dtypes)
    table = VersionedTable(path, schema, partition_by)
    table.overwrite(df)
    return table.read(df.sparkSession)


def _version_file(path: str, version: int) -> str:
    return f"{path}/_versions/{version:012d}.json"


def _read_latest_state(spark: SparkSession, path: str) -> tuple[int, dict]:
    fs = HadoopFileSystem(spark, path)
    version = _read_version_hint(fs, path) or int(
        (fs.last_name(f"{path}/_versions", "*.json") or "0").split(".")[0]
    )
    while fs.exists(_version_file(path, version + 1)):
        version += 1
    return version, (
        json.loads(fs.read_text(_version_file(path, version))) if version else {}
    )


def _read_version_hint(fs: HadoopFileSystem, path: str) -> int:
    """Return the hinted version, or 0 if the hint is missing, partially written or points to a deleted manifest."""
    try:
        version = (
            int(fs.read_text(f"{path}/_latest")) if fs.exists(f"{path}/_latest") else 0
        )
    except (Py4JJavaError, ValueError):
        return 0
    return version if fs.exists(_version_file(path, version)) else 0
