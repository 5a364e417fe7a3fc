"""Streaming sessionization of document lines: one session for the posting and one per later correction."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.money import cents, total
from tallyflow.functions.utc import time_bucket
from tallyflow.operators.events import timed_events
from tallyflow.operators.replica import Replica
from tallyflow.schemas import POSITION, POSITION_SCHEMA
from tallyflow.sources.batches import AppendOnlyTable, Batch
from tallyflow.sources.scratch import cached
from tallyflow.sources.topics import Topic
from tallyflow.streaming.runner import StreamSettings, start_stateless

_AMOUNTS = ("sales_turnover", "purchase_turnover")


@dataclass(frozen=True)
class DocumentSessions:
    """Event sessions per document, where a gap longer than `gap_seconds` starts a new session.

    Spark's session windows require a watermark, which drops late events, and process each document in a
    single task. Instead, each batch stores partial aggregates (`fragments`) per document, item and time slot.
    A slot is as long as the gap, so it cannot contain a session boundary and the partial aggregates merge
    into the same sessions in any order. The gap must therefore never change for a given `path`.
    Each batch recomputes only the documents it affects.
    """

    path: str
    gap_seconds: int = 30 * 60

    @property
    def fragments(self) -> AppendOnlyTable:
        schema = (
            "document_no string, slot bigint, item_no string, first_arrival timestamp, "
            "last_arrival timestamp, events bigint, sales_turnover double, purchase_turnover double"
        )
        return AppendOnlyTable(f"{self.path}/fragments", schema)

    @property
    def summaries(self) -> Replica:
        """Sessions keyed by document and first slot, deleted if a late event merges them into an earlier one."""
        schema = (
            "document_no string, slot bigint, first_arrival timestamp, last_arrival timestamp, events bigint, "
            "distinct_items bigint, sales_turnover double, purchase_turnover double, "
            f"deleted boolean, {POSITION_SCHEMA}"
        )
        return Replica(f"{self.path}/summaries", schema, ["document_no", "slot"])

    def add(self, events: DataFrame, batch: Batch) -> None:
        """Update the sessions with a batch of events, which must include `msg_time`."""
        lines = events.withColumns(
            {
                "slot": time_bucket("msg_time", self.gap_seconds),
                "first_arrival": F.col("msg_time"),
                "last_arrival": F.col("msg_time"),
                "events": F.lit(1),
            }
        )
        with cached(
            lines.groupBy("document_no", "slot", "item_no").agg(
                *_arrival_bounds(), *_sum_aggregates()
            )
        ) as incoming:
            self.fragments.append(incoming.sortWithinPartitions("document_no"), batch)
            # Document numbers mostly increase, so a range filter lets the scan skip old files.
            range_filter = F.col("document_no").between(
                *incoming.agg(F.min("document_no"), F.max("document_no")).first()
            )
            stored = self.fragments.read(events.sparkSession).filter(range_filter)
            with cached(
                stored.join(
                    incoming.select("document_no").distinct(),
                    "document_no",
                    "left_semi",
                )
            ) as affected:
                self.summaries.merge(
                    Replica.stamped(self._bursts(affected), batch), batch
                )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one summary row per session, including open sessions."""
        amounts = [cents(F.col(name)).alias(name) for name in _AMOUNTS]
        sessions = self.summaries.live(spark)
        return sessions.select(
            "document_no",
            "first_arrival",
            "last_arrival",
            "events",
            "distinct_items",
            *amounts,
        )

    def _bursts(self, fragments: DataFrame) -> DataFrame:
        """Return a session summary for each slot that starts a session and a delete marker for every other slot.

        `fragments` must hold all partial aggregates of the documents it covers.
        """
        # The window sees at most one row per document and slot, regardless of the number of lines.
        document_window = Window.partitionBy("document_no").orderBy("slot")
        gap_micros = F.unix_micros("first_arrival") - F.unix_micros(
            F.lag("last_arrival").over(document_window)
        )
        slots = (
            fragments.groupBy("document_no", "slot")
            .agg(*_arrival_bounds())
            .withColumn(
                "opening",
                F.when(gap_micros <= self.gap_seconds * 1_000_000, None).otherwise(
                    F.col("slot")
                ),
            )
            .select(
                "document_no",
                "slot",
                F.max("opening").over(document_window).alias("burst"),
            )
        )
        sessions = (
            fragments.join(slots, ["document_no", "slot"])
            .groupBy("document_no", F.col("burst").alias("slot"))
            .agg(
                *_arrival_bounds(),
                *_sum_aggregates(),
                F.count_distinct("item_no").alias("distinct_items"),
            )
        )
        merged_slots = slots.filter(F.col("slot") != F.col("burst")).drop("burst")
        return sessions.unionByName(merged_slots, allowMissingColumns=True).withColumn(
            "deleted", F.col("events").isNull()
        )


def _arrival_bounds() -> list[Column]:
    return [
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    ]


def _sum_aggregates() -> list[Column]:
    return [
        F.sum("events").alias("events"),
        *[total(name).alias(name) for name in _AMOUNTS],
    ]


def start_document_sessions(
    spark: SparkSession,
    event_topic: Topic,
    sessions: DocumentSessions,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a stream that sessionizes events with a valid timestamp and a document number."""

    def update_sessions(messages: DataFrame, batch: Batch) -> None:
        sessions.add(
            timed_events(messages).filter(F.col("document_no").isNotNull()), batch
        )

    return start_stateless(
        settings.follow(spark, event_topic).select(*POSITION, "msg_time", "msg_value"),
        settings,
        update_sessions,
    )
