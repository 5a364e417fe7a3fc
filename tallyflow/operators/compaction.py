"""Repartition stored days for compaction, so that the same task both merges and writes a day's rows.

A group-by spreads every day across all tasks, so writing by day needs a second shuffle. Row counts per day are
known in advance, so one shuffle can serve both: small days share a task, and large days are split by key.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.schemas import DIMENSIONS, TIME
from tallyflow.session import get_advisory_partition_bytes
from tallyflow.sources.versioned import TableVersion

# Repartitioned rows with the same values in these columns are written to the same file.
FILE_KEYS = ("day", "task")
# Rows are already sorted for the partitioned write, so sort-based aggregation avoids building a hash table.
SORT_AGGREGATE_SETTINGS = {"spark.sql.execution.replaceHashWithSortAgg": "true"}

# Approximate shuffle size of a stored row (23 columns).
_ROW_BYTES = 256
# A day is skewed if any of its tasks exceeds this multiple of the target row count.
_TOLERATED_SKEW = 1.25


def find_balanced_days(version: TableVersion, days: Collection[str]) -> dict[str, int]:
    """Return row counts for the days that `repartition_days` can distribute evenly.

    Rows with the same key cannot be split, so days that need multiple tasks are checked for skew first.
    """
    row_counts = version.row_counts(days)
    target_rows = _rows_per_task(version.spark)
    large_days = {
        day: row_count
        for day, row_count in row_counts.items()
        if row_count > target_rows
    }
    if not large_days:
        return row_counts
    task_sizes = (
        _with_task(version, _assign_tasks_to_days(version.spark, large_days))
        .groupBy(*FILE_KEYS)
        .count()
    )
    skewed_days = version.table.partitions_of(
        task_sizes.filter(F.col("count") > _TOLERATED_SKEW * target_rows)
    )
    return {
        day: row_count
        for day, row_count in row_counts.items()
        if day not in skewed_days
    }


def repartition_days(version: TableVersion, row_counts: Mapping[str, int]) -> DataFrame:
    """Read the days in `row_counts` into one size-bounded partition per `task`, sorted by day and key."""
    tasks_by_day = _assign_tasks_to_days(version.spark, row_counts)
    partitioned = _with_task(version, tasks_by_day).repartitionById(
        max(ids.stop for ids in tasks_by_day.values()), "task"
    )
    return partitioned.sortWithinPartitions(*FILE_KEYS, TIME, *DIMENSIONS)


def _rows_per_task(spark: SparkSession) -> int:
    return math.ceil(get_advisory_partition_bytes(spark) / _ROW_BYTES)


def _assign_tasks_to_days(
    spark: SparkSession, row_counts: Mapping[str, int]
) -> dict[str, range]:
    """Bin-pack days into tasks: reuse the last task if the day fits, otherwise allocate as many new ones as needed."""
    target_rows = _rows_per_task(spark)
    # Opening a file has a fixed cost, so even a small store is written in parallel.
    capacity = min(
        target_rows,
        math.ceil(sum(row_counts.values()) / spark.sparkContext.defaultParallelism),
    )
    tasks_by_day, num_tasks, free_capacity = {}, 0, 0
    for day, row_count in sorted(row_counts.items()):
        tasks_needed = math.ceil(row_count / target_rows)
        if row_count > free_capacity:
            num_tasks = num_tasks + tasks_needed
            free_capacity = capacity
        tasks_by_day[day], free_capacity = (
            range(num_tasks - tasks_needed, num_tasks),
            free_capacity - row_count,
        )
    return tasks_by_day


def _with_task(version: TableVersion, tasks_by_day: Mapping[str, range]) -> DataFrame:
    assignments = [
        {"name": day, "first": ids.start, "tasks": len(ids)}
        for day, ids in tasks_by_day.items()
    ]
    # Safe to broadcast: one row per day, regardless of data volume.
    task_lookup = F.broadcast(
        version.spark.createDataFrame(pa.Table.from_pylist(assignments))
    )
    df = version.read(tasks_by_day)
    joined = df.join(
        task_lookup,
        F.unix_date("day") == F.unix_date(F.col("name").cast("date")),
        "left",
    )
    task_id = F.col("first") + F.pmod(F.xxhash64(TIME, *DIMENSIONS), "tasks")
    return joined.select(*df.columns, task_id.cast("int").alias("task"))
