"""Streaming ingestion of published events into the rollup store."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.events import decode_events
from tallyflow.operators.store import RollupStore
from tallyflow.schemas import POSITION, REJECT_SCHEMA
from tallyflow.sources.batches import AppendOnlyTable, Batch
from tallyflow.sources.topics import Topic
from tallyflow.sources.versioned import ConcurrentWriteError
from tallyflow.streaming.runner import StreamSettings, start_stateless


def reject_table(path: str) -> AppendOnlyTable:
    return AppendOnlyTable(path, REJECT_SCHEMA)


def start_ingest(
    spark: SparkSession,
    event_topic: Topic,
    store: RollupStore,
    rejects: AppendOnlyTable,
    settings: StreamSettings,
    merge: bool = False,
    compact_after: int = 60,
) -> StreamingQuery:
    """Start a stream that ingests each event into its day partition, however late it arrives.

    Messages without a valid timestamp go to a `reject_table`. By default, each batch appends partial
    aggregates that are summed on read, and a day is compacted once it spans `compact_after` writes.
    With `merge`, each batch is upserted immediately, which suits a few large batches. Both tables
    track committed batches, so writes are idempotent across restarts.
    """
    is_rejected = F.col("reason").isNotNull()

    def decode(messages: DataFrame) -> DataFrame:
        return decode_events(messages).withColumn(
            "msg_value", F.when(is_rejected, F.col("msg_value"))
        )

    def ingest_batch(decoded: DataFrame, batch: Batch) -> None:
        rejects.append(decoded.filter(is_rejected).hint("rebalance"), batch)
        (store.upsert if merge else store.ingest)(decoded, batch)
        # A write conflict with a maintenance job on one of these days must not fail the stream.
        with suppress(ConcurrentWriteError):
            store.compact(spark, store.fragmented_days(spark, compact_after))

    return start_stateless(
        settings.follow(spark, event_topic).select(*POSITION, "msg_value"),
        settings,
        ingest_batch,
        decode,
    )
