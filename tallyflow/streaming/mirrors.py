"""Streaming replication of arbitrary CDC topics into current-state tables, using a user-defined mapping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.changes import (
    has_image,
    is_delete,
    parse_envelopes,
    typed_columns,
)
from tallyflow.operators.replica import Replica
from tallyflow.schemas import POSITION, POSITION_SCHEMA, Field, fields_ddl
from tallyflow.sources.batches import Batch
from tallyflow.sources.topics import Topic, require_log_order
from tallyflow.streaming.runner import StreamSettings, start_stateless

RECORD_KEY = ("topic", "msg_key")


@dataclass(frozen=True)
class Mirror:
    """Replica tables under `path`. `targets` maps topics to tables, and `fields` maps tables to their columns.

    Records are keyed by topic and message key, so multiple topics can share a table.
    """

    path: str
    targets: Mapping[str, str]
    fields: Mapping[str, Sequence[Field]]

    def __post_init__(self):
        if tables_without_fields := [
            table for table in self.tables if not self.fields.get(table)
        ]:
            raise ValueError(
                f"no fields are declared for {', '.join(tables_without_fields)}"
            )

    @property
    def tables(self) -> list[str]:
        return sorted(set(self.targets.values()))

    def replica(self, table: str) -> Replica:
        schema = f"topic string, msg_key string, {fields_ddl(self.fields[table])}, deleted boolean, {POSITION_SCHEMA}"
        return Replica(f"{self.path}/{table}", schema, RECORD_KEY)

    def merge(self, messages: DataFrame, batch: Batch) -> None:
        """Merge messages from mapped topics. Tombstones delete records; other messages with no image are ignored."""
        is_tombstone = F.col("msg_value").isNull()
        batch_topics = [
            topic for (topic,) in messages.select("topic").distinct().collect()
        ]
        for table in sorted({self.targets[topic] for topic in batch_topics}):
            table_messages = messages.filter(
                F.col("topic").isin(
                    [topic for topic in batch_topics if self.targets[topic] == table]
                )
            )
            changes = parse_envelopes(table_messages, self.fields[table]).filter(
                is_tombstone | has_image()
            )
            columns = typed_columns(F.col("image"), self.fields[table])
            is_deleted = (is_tombstone | is_delete()).alias("deleted")
            self.replica(table).merge(
                changes.select(*RECORD_KEY, *columns, is_deleted, *POSITION), batch
            )


def start_mirroring(
    spark: SparkSession,
    sources: Sequence[Topic],
    mirror: Mirror,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a stream that keeps the mirror up to date, ignoring unmapped topics and messages without a key."""
    messages = reduce(
        DataFrame.unionByName,
        [settings.follow(spark, require_log_order(source)) for source in sources],
    )
    mapped = messages.filter(
        F.col("topic").isin(list(mirror.targets)) & F.col("msg_key").isNotNull()
    )
    return start_stateless(mapped.drop("msg_time"), settings, mirror.merge)
