"""Replica tables, kept in sync with a source table by merging its CDC changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.changes import latest_per_key
from tallyflow.operators.masters import MASTER_KEY, MASTER_SCHEMA
from tallyflow.schemas import LEDGER, POSITION_SCHEMA, fields_ddl
from tallyflow.sources.batches import Batch
from tallyflow.sources.scratch import cached
from tallyflow.sources.versioned import VersionedTable

# Partition holding changed records that have not yet been compacted into their buckets.
RECENT_PARTITION = "-1"


@dataclass(frozen=True)
class Replica:
    """A table of the latest change per key, with its `deleted` flag and log position.

    Records are soft-deleted, so a late-arriving older change cannot restore them. Merges are
    therefore idempotent and independent of load order.

    Rows are stored in `buckets` partitions. If `span` is set, that many consecutive values of a numeric
    key share a bucket, which co-locates changes to recent entries; otherwise the key is hashed.

    A small batch can touch every bucket, so changed records are first buffered in a separate partition
    that takes precedence on read. The affected buckets are rewritten only when that partition would
    exceed `recent_limit` records. Concurrent writers are not supported.
    """

    path: str
    schema: str
    keys: Sequence[str]
    buckets: int = 8
    span: int | None = None
    recent_limit: int = 100_000

    @property
    def table(self) -> VersionedTable:
        layout = f"{self.buckets} buckets, " + (
            f"{self.span} keys in a row" if self.span else "hashed"
        )
        return VersionedTable(self.path, f"{self.schema}, bucket int", "bucket", layout)

    def merge(self, changes: DataFrame, batch: Batch | None = None) -> None:
        """Apply inserts, updates and deletes atomically."""
        version = self.table.version(changes.sparkSession)
        if version.holds(batch):
            return
        recent_df = version.read([RECENT_PARTITION]).drop("bucket")
        pending_df = latest_per_key(
            recent_df.unionByName(changes.select(*recent_df.columns)), self.keys
        )
        with cached(pending_df.withColumn("bucket", self._bucket())) as latest_df:
            bucket_counts = dict(
                latest_df.groupBy(F.col("bucket").cast("string")).count().collect()
            )
            skip_compaction = sum(bucket_counts.values()) <= self.recent_limit
            if version.folders(bucket_counts):
                stored_df = version.read(bucket_counts)
                existing_df = (
                    stored_df.join(latest_df, list(self.keys), "left_semi")
                    if skip_compaction
                    else stored_df
                )
                latest_df = latest_per_key(
                    existing_df.unionByName(latest_df), self.keys
                )
            if skip_compaction:
                version.replace(
                    [RECENT_PARTITION],
                    latest_df.withColumn("bucket", F.lit(int(RECENT_PARTITION))),
                    batch,
                )
            else:
                version.replace([RECENT_PARTITION, *bucket_counts], latest_df, batch)

    @staticmethod
    def stamped(rows: DataFrame, batch: Batch) -> DataFrame:
        """Use the batch number as the log position of stream-computed rows, so later batches take precedence."""
        return rows.withColumns(
            {"msg_partition": F.lit(0), "msg_offset": F.lit(batch.number)}
        )

    def records(self, spark: SparkSession) -> DataFrame:
        """Return all records, including soft-deleted ones."""
        version = self.table.version(spark)
        buckets = [
            bucket for bucket in version.partitions if bucket != RECENT_PARTITION
        ]
        if not buckets or RECENT_PARTITION not in version.partitions:
            return version.read().drop("bucket")
        recent_df = version.read([RECENT_PARTITION])
        return recent_df.unionByName(
            version.read(buckets).join(recent_df, list(self.keys), "left_anti")
        ).drop("bucket")

    def live(self, spark: SparkSession) -> DataFrame:
        """Return the records that have not been deleted from the source table."""
        return self.records(spark).filter(~F.col("deleted")).drop("deleted")

    def _bucket(self) -> Column:
        bucket_key = (
            F.floor(F.col(self.keys[0]) / self.span)
            if self.span
            else F.xxhash64(*self.keys)
        )
        return F.pmod(bucket_key, F.lit(self.buckets)).cast("int")


def ledger_replica(
    path: str, num_buckets: int = 4099, span: int = 2_000_000
) -> Replica:
    """Return a replica for the ledger changes produced by `get_keyed_changes`."""
    schema = f"{fields_ddl(LEDGER.fields)}, deleted boolean, {POSITION_SCHEMA}"
    return Replica(path, schema, [LEDGER.key.name], num_buckets, span)


def master_replica(path: str, num_buckets: int = 8) -> Replica:
    """Return a replica for the `extract_master_changes` output of one or more dimensions."""
    return Replica(path, MASTER_SCHEMA, MASTER_KEY, num_buckets)
