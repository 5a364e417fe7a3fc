"""Streaming volume and health metrics for a CDC topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.changes import (
    CREATE,
    DELETE,
    SNAPSHOT,
    UPDATE,
    has_image,
    parse_envelopes,
)
from tallyflow.schemas import LEDGER, columns_ddl
from tallyflow.sources.batches import Batch
from tallyflow.sources.topics import Topic
from tallyflow.sources.versioned import VersionedTable
from tallyflow.streaming.runner import StreamSettings, start_stateful

_COUNTS = ("messages", "inserts", "updates", "deletes", "tombstones", "unreadable")


def intake_table(path: str) -> VersionedTable:
    return VersionedTable(
        path, f"window_start timestamp, {columns_ddl(_COUNTS, 'bigint')}"
    )


def count_intake_by_window(
    messages: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Count messages by type over sliding windows of arrival time."""
    op = F.when(has_image(), F.col("op"))
    is_tombstone = F.col("msg_value").isNull()
    classified = parse_envelopes(messages, [LEDGER.key]).select(
        "msg_time",
        F.lit(True).alias("messages"),
        op.isin(CREATE, SNAPSHOT).alias("inserts"),
        (op == UPDATE).alias("updates"),
        (op == DELETE).alias("deletes"),
        is_tombstone.alias("tombstones"),
        (~is_tombstone & ~has_image()).alias("unreadable"),
    )
    counts = classified.groupBy(
        F.window("msg_time", window_duration, slide_duration)
    ).agg(*[F.count_if(name).alias(name) for name in _COUNTS])
    return counts.select(F.col("window.start").alias("window_start"), *_COUNTS)


def start_intake_monitor(
    spark: SparkSession,
    topic: Topic,
    metrics_table: VersionedTable,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a stream that maintains an `intake_table`. Late messages update their windows regardless of age.

    There are about 35,000 windows a year, so both the state and the table stay small.
    """

    def upsert_windows(changed: DataFrame, batch: Batch) -> None:
        version = metrics_table.version(spark)
        unchanged = version.read().join(changed, "window_start", "left_anti")
        version.replace(
            version.partitions, unchanged.unionByName(changed).hint("rebalance"), batch
        )

    return start_stateful(
        count_intake_by_window(settings.follow(spark, topic)), settings, upsert_windows
    )
