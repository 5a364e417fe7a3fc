"""Streams that keep replicas of source tables up to date."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.changes import get_keyed_changes
from tallyflow.operators.masters import union_by_dimension, extract_master_changes
from tallyflow.operators.replica import Replica
from tallyflow.schemas import LEDGER, POSITION, SourceTable
from tallyflow.sources.batches import Batch
from tallyflow.sources.topics import Topic, require_log_order
from tallyflow.streaming.runner import StreamSettings, start_stateless


def start_master_upserts(
    spark: SparkSession,
    topics: Mapping[SourceTable, Topic],
    replica: Replica,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a stream that merges master changes into a `master_replica`, reading each message only once."""

    def merge_batch(messages: DataFrame, batch: Batch) -> None:
        replica.merge(extract_master_changes(messages, list(topics)), batch)

    streams = {
        table: settings.follow(spark, require_log_order(topic))
        for table, topic in topics.items()
    }
    return start_stateless(union_by_dimension(streams), settings, merge_batch)


def start_ledger_upserts(
    spark: SparkSession, ledger: Topic, replica: Replica, settings: StreamSettings
) -> StreamingQuery:
    """Start a stream that merges ledger changes into a `ledger_replica`."""

    def merge_batch(messages: DataFrame, batch: Batch) -> None:
        replica.merge(get_keyed_changes(messages, LEDGER.fields), batch)

    return start_stateless(
        settings.follow(spark, require_log_order(ledger)).select(
            *POSITION, "msg_value"
        ),
        settings,
        merge_batch,
    )
