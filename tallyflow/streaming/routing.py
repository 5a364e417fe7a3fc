"""A stream that routes mixed CDC messages to one typed table per captured source table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.changes import decode, has_image
from tallyflow.schemas import (
    CAPTURED_TABLES,
    POSITION,
    POSITION_SCHEMA,
    SourceTable,
    fields_ddl,
)
from tallyflow.sources.batches import AppendOnlyTable, Batch
from tallyflow.sources.scratch import cached
from tallyflow.sources.topics import Topic
from tallyflow.streaming.runner import StreamSettings, start_stateless


@dataclass(frozen=True)
class ChangeTables:
    """The output directory and captured source tables of the routing stream."""

    path: str
    captured: Sequence[SourceTable] = CAPTURED_TABLES

    def of(self, table: SourceTable) -> AppendOnlyTable:
        """Return the typed change table for a source table."""
        schema = f"{POSITION_SCHEMA}, op string, {fields_ddl(table.fields)}"
        return AppendOnlyTable(f"{self.path}/tables/{table.name}", schema)

    @property
    def tally(self) -> AppendOnlyTable:
        """Message counts per batch and topic, including topics that are not captured."""
        return AppendOnlyTable(f"{self.path}/tally", "topic string, messages bigint")


def start_routing(
    spark: SparkSession,
    sources: Sequence[Topic],
    tables: ChangeTables,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a stream that routes captured messages with a row image by topic. Other topics are only counted."""
    tables_by_topic = {table.topic: table for table in tables.captured}

    def write_changes(messages: DataFrame, topic: str, batch: Batch) -> None:
        changes = decode(
            messages.filter(F.col("topic") == topic), tables_by_topic[topic].fields
        )
        tables.of(tables_by_topic[topic]).append(changes.filter(has_image()), batch)

    def route_batch(messages: DataFrame, batch: Batch) -> None:
        with cached(
            messages.groupBy("topic").agg(F.count("*").alias("messages"))
        ) as topic_counts:
            captured_counts = dict(
                topic_counts.filter(
                    F.col("topic").isin(list(tables_by_topic))
                ).collect()
            )
            tables.tally.append(topic_counts.hint("rebalance"), batch)
        if not captured_counts:
            return
        # Decode the largest topic directly from the source. Cache the others so they share one extra scan.
        *smaller_topics, largest_topic = sorted(
            captured_counts, key=captured_counts.get
        )
        write_changes(messages, largest_topic, batch)
        with cached(
            messages.filter(F.col("topic").isin(smaller_topics))
        ) as remaining_messages:
            for topic in smaller_topics:
                write_changes(remaining_messages, topic, batch)

    streams = [settings.follow(spark, source) for source in sources]
    messages = reduce(DataFrame.unionByName, streams).select(
        "topic", *POSITION, "msg_value"
    )
    return start_stateless(messages, settings, route_batch)
