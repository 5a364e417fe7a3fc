"""The rollup store: turnover partitioned by UTC day, with ingestion, compaction, backfill and repair operations."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.utc import GRAIN_SECONDS, TimeRange, truncate, utc_day
from tallyflow.operators.compaction import (
    FILE_KEYS,
    SORT_AGGREGATE_SETTINGS,
    repartition_days,
    find_balanced_days,
)
from tallyflow.operators.enrichment import (
    CUSTOMER_LABELS,
    MasterSnapshot,
    attach_item,
    item_labels,
)
from tallyflow.operators.rollup import to_rollup_rows, merge_rollup_rows
from tallyflow.schemas import (
    CATEGORY,
    CUSTOMER,
    OTHER,
    STORE_COLUMNS,
    STORE_SCHEMA,
    TIME,
    UNKNOWN,
)
from tallyflow.session import scoped_settings
from tallyflow.sources.batches import Batch
from tallyflow.sources.scratch import materialize
from tallyflow.sources.versioned import TableVersion, VersionedTable

# ID prefix of a fully merged write, which has one row per timestamp and dimension combination.
_MERGED_PREFIX = "merged-"


@dataclass(frozen=True)
class RollupStore:
    """A rollup table stored at `path`. Every commit is atomic, so readers never see a partial write.

    Timestamps keep millisecond precision unless a `grain`, from a second up to a day, truncates them.
    The grain is recorded with the store, and using the store with a different grain is an error.
    """

    path: str
    grain: str | None = None

    def __post_init__(self):
        if self.grain not in (None, *GRAIN_SECONDS):
            raise ValueError(
                f"the grain of a store is one of {', '.join(GRAIN_SECONDS)}, not {self.grain!r}"
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> RollupStore:
        """Open the store at `path` with its recorded grain, or return a new store without a grain."""
        table = VersionedTable.find(spark, path)
        return cls(path, table and table.layout or None)

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(
            self.path, f"{STORE_SCHEMA}, day date", "day", layout=self.grain or ""
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows as stored, including `day`. Rows from different batches may still be partial aggregates."""
        return self.table.read(spark)

    def read_merged(self, spark: SparkSession) -> DataFrame:
        """Read one row per timestamp and dimension combination. Only uncompacted days are shuffled."""
        version = self.table.version(spark)
        unmerged_days = _find_unmerged_days(version)
        compacted_df = version.read(
            set(version.partitions).difference(unmerged_days)
        ).select(*STORE_COLUMNS)
        return (
            compacted_df.unionByName(merge_rollup_rows(version.read(unmerged_days)))
            if unmerged_days
            else compacted_df
        )

    def load(
        self, df: DataFrame, batch: Batch | None = None, merge: bool = False
    ) -> int:
        """Append rollup rows, such as another store's history. If `merge` is set, merge partial aggregates first."""
        df = self._at_grain(df)
        if merge:
            return _merge_and_replace_days(
                self.table.version(df.sparkSession), [], df, batch
            )
        return self.table.append(_with_day(df), batch)

    def ingest(self, events_df: DataFrame, batch: Batch | None = None) -> int:
        """Roll up events and append them to their day partitions. The cost is independent of the store's size."""
        return self.load(to_rollup_rows(events_df), batch, merge=True)

    def upsert(self, events_df: DataFrame, batch: Batch | None = None) -> int:
        """Merge events into their day partitions, leaving other days untouched. The events are read twice."""
        version = self.table.version(events_df.sparkSession)
        if version.holds(batch):
            return 0
        incoming_df = _with_day(self._rows(events_df))
        days = self.table.partitions_of(incoming_df)
        return _merge_and_replace_days(
            version, days, incoming_df.unionByName(version.read(days)), batch
        )

    def fragmented_days(self, spark: SparkSession, min_writes: int = 2) -> list[str]:
        """Return the days whose rows are spread across at least `min_writes` writes."""
        return sorted(
            day
            for day, ids in self.table.version(spark).writes.items()
            if len(ids) >= min_writes
        )

    def compact(self, spark: SparkSession, days: Collection[str] | None = None) -> int:
        """Merge partial aggregates for the given ISO days (default: all). Safe to run concurrently with ingestion.

        Already compacted days are skipped, so the cost depends on what was ingested since the last compaction.
        Rows are shuffled once, to the task that merges and writes them. Skewed days, where a hot key would
        overload a task, are replaced in a separate commit that pre-aggregates before the shuffle.
        """
        version = self.table.version(spark)
        pending_days = [
            day for day in _find_unmerged_days(version) if days is None or day in days
        ]
        if not pending_days:
            return 0
        num_written = 0
        if balanced_days := find_balanced_days(version, pending_days):
            with scoped_settings(spark, SORT_AGGREGATE_SETTINGS):
                num_written += _merge_and_replace_days(
                    version,
                    balanced_days,
                    repartition_days(version, balanced_days),
                    dealt_by=FILE_KEYS,
                )
        if skewed_days := [day for day in pending_days if day not in balanced_days]:
            num_written += _merge_and_replace_days(
                version, skewed_days, version.read(skewed_days)
            )
        return num_written

    def backfill(self, events_df: DataFrame, start: date, end: date) -> int:
        """Overwrite the days from `start` (inclusive) to `end` (exclusive) with the events in that range.

        Let the streams catch up first: any of these events they ingest afterwards would be double-counted.
        """
        version = self.table.version(events_df.sparkSession)
        days = [
            day
            for day in version.partitions
            if start.isoformat() <= day < end.isoformat()
        ]
        return _merge_and_replace_days(
            version, days, self._rows(TimeRange(start, end).select(events_df))
        )

    def repair_labels(self, masters: MasterSnapshot) -> DataFrame:
        """Backfill labels from late-arriving item and customer records, and return the repaired rows.

        Labels resolved at ingestion are preserved, even if outdated. Only rows with missing labels
        are joined, and only days with repaired rows are rewritten.
        """
        version = self.table.version(masters.records.sparkSession)
        is_unmatched = _is_item_unmatched() | _is_customer_unmatched(masters)
        candidates_df = materialize(
            _backfill_labels(version.read().filter(is_unmatched), masters)
        )
        repaired_df = candidates_df.filter("repaired")
        if days := self.table.partitions_of(repaired_df):
            replacement_df = candidates_df.filter(self.table.in_partitions(days)).drop(
                "repaired"
            )
            version.replace(days, replacement_df, keep=~is_unmatched)
        return repaired_df.select(*STORE_COLUMNS)

    def _rows(self, events_df: DataFrame) -> DataFrame:
        return to_rollup_rows(self._at_grain(events_df))

    def _at_grain(self, df: DataFrame) -> DataFrame:
        return df.withColumn(TIME, truncate(self.grain)) if self.grain else df


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", utc_day())


def _merge_and_replace_days(
    version: TableVersion,
    days: Collection[str],
    df: DataFrame,
    batch: Batch | None = None,
    dealt_by: Sequence[str] = (),
) -> int:
    merged_df = (
        merge_rollup_rows(df, dealt_by)
        if dealt_by
        else _with_day(merge_rollup_rows(df))
    )
    return version.replace(
        days, merged_df, batch, _MERGED_PREFIX, rebalance=not dealt_by
    )


def _find_unmerged_days(version: TableVersion) -> list[str]:
    return [
        day
        for day, ids in version.writes.items()
        if len(ids) > 1 or not ids[0].startswith(_MERGED_PREFIX)
    ]


def _is_item_unmatched() -> Column:
    """Return a predicate for rows where enrichment found no item record."""
    return F.col(CATEGORY).isNull()


def _is_customer_unmatched(masters: MasterSnapshot) -> Column:
    """Return a predicate for rows where enrichment found no customer record.

    All purchases also have UNKNOWN labels, with customer OTHER. They match only if that customer record exists.
    """
    all_unknown = reduce(
        and_, [F.col(name).eqNullSafe(UNKNOWN) for name in CUSTOMER_LABELS]
    )
    return (
        all_unknown
        if CUSTOMER.name in masters.others
        else all_unknown & ~F.col("customer_no").eqNullSafe(OTHER)
    )


def _backfill_labels(df: DataFrame, masters: MasterSnapshot) -> DataFrame:
    """Fill in missing labels from the current master data and flag the updated rows as `repaired`."""
    can_repair_item = _is_item_unmatched() & F.col("item").isNotNull()
    customer_labels = {
        name: F.col(f"customer.{label}") for name, label in CUSTOMER_LABELS.items()
    }
    can_repair_customer = _is_customer_unmatched(masters) & reduce(
        or_, [label != UNKNOWN for label in customer_labels.values()]
    )
    updates = {
        name: F.when(can_repair, label).otherwise(F.col(name))
        for can_repair, labels in (
            (can_repair_item, item_labels()),
            (can_repair_customer, customer_labels),
        )
        for name, label in labels.items()
    }
    joined_df = attach_item(
        df, masters, customer=masters.lookup({CUSTOMER: "customer_no"})
    )
    return joined_df.withColumns(
        {**updates, "repaired": can_repair_item | can_repair_customer}
    ).select(*df.columns, "repaired")
