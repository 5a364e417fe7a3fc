"""The main stream, which transforms ledger changes into enriched turnover events."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.enrichment import MasterSnapshot, enrich, requires_shuffle
from tallyflow.operators.events import encode_events
from tallyflow.operators.masters import read_current_masters
from tallyflow.operators.replica import RECENT_PARTITION, Replica
from tallyflow.operators.turnover import STANDARD_TYPES, DocumentTypes, turnover_lines
from tallyflow.schemas import MASTER_TABLES, POSITION, SourceTable
from tallyflow.sources.batches import (
    BATCH_COLUMNS,
    BATCH_NUMBER,
    BATCH_SIZE,
    Batch,
    StagedBatch,
)
from tallyflow.sources.scratch import ScratchTables
from tallyflow.sources.topics import Topic
from tallyflow.streaming.replicas import start_master_upserts
from tallyflow.streaming.runner import (
    CATCH_UP_LIMIT,
    Delivery,
    StreamSettings,
    start_decoded,
)

# Writes one batch of events with their log positions and returns the number written.
EventSink = Callable[[DataFrame, Batch], int]

# Maximum number of batches written by one job, each to its own directory.
_MAX_BATCHES_PER_GROUP = 2_000
# After a master data change, the lookahead grows by this many batches per batch published without another change.
_LOOKAHEAD_PER_UNCHANGED_BATCH = 8
_EVENTS_PER_GROUP = 100_000

_log = logging.getLogger(__name__)


class MasterSource(Protocol):
    """Provides the master data for each batch."""

    topics: Mapping[SourceTable, Topic]

    def current(self, spark: SparkSession) -> MasterSnapshot:
        """Return the current master data snapshot, reusing the same object until the data changes."""


class FullRefreshMasters:
    """Reloads the master topics in full whenever they grow. Persists no state and suits a few large batches."""

    def __init__(self, topics: Mapping[SourceTable, Topic]):
        self.topics = topics
        self._steps = ScratchTables()
        self._marks: list | None = None
        self._snapshot: MasterSnapshot | None = None

    def current(self, spark: SparkSession) -> MasterSnapshot:
        change_markers = [topic.mark(spark) for topic in self.topics.values()]
        if None in change_markers or change_markers != self._marks:
            self._steps.remove(spark)
            with self._steps.recording():
                self._snapshot, self._marks = (
                    MasterSnapshot.take(read_current_masters(spark, self.topics)),
                    change_markers,
                )
        return self._snapshot


class ReplicatedMasters:
    """Incrementally merges new master messages into a replica before every batch.

    Each message is parsed only once regardless of topic size, as a long-running service requires. Statistics for
    the replica's buckets are recomputed only after a rewrite; otherwise only its recent changes are measured.
    """

    def __init__(
        self, topics: Mapping[SourceTable, Topic], replica: Replica, checkpoint: str
    ):
        self.topics = topics
        self._replica = replica
        self._settings = StreamSettings.catch_up(checkpoint)
        self._marks: list | None = None
        self._version: int | None = None
        self._folders: list[str] | None = None
        self._settled: MasterSnapshot | None = None
        self._snapshot: MasterSnapshot | None = None
        self._settled_steps = ScratchTables()
        self._recent_steps = ScratchTables()

    def current(self, spark: SparkSession) -> MasterSnapshot:
        change_markers = [topic.mark(spark) for topic in self.topics.values()]
        if None in change_markers or change_markers != self._marks:
            start_master_upserts(
                spark, self.topics, self._replica, self._settings
            ).awaitTermination()
            self._marks = change_markers
        version = self._replica.table.version(spark)
        buckets = set(version.partitions) - {RECENT_PARTITION}
        if version.folders(buckets) != self._folders:
            self._settled_steps.remove(spark)
            with self._settled_steps.recording():
                self._settled, self._folders = MasterSnapshot.of_stored(
                    version.read(buckets)
                ), version.folders(buckets)
        if version.number != self._version:
            self._recent_steps.remove(spark)
            with self._recent_steps.recording():
                self._snapshot, self._version = (
                    self._settled.overlaid(version.read([RECENT_PARTITION])),
                    version.number,
                )
        return self._snapshot


@dataclass(frozen=True)
class BulkSink:
    """An event sink that can stage multiple batches in one job and then publish them individually.

    `encode` maps each event with `BATCH_COLUMNS` to exactly one row, preserving its `BATCH_NUMBER`.
    `prepare` and `publish` behave like the corresponding `Topic` methods.
    """

    encode: Callable[[DataFrame], DataFrame]
    prepare: Callable[
        [DataFrame, Sequence[Batch]],
        AbstractContextManager[Iterator[DataFrame | StagedBatch]],
    ]
    publish: Callable[[DataFrame | StagedBatch, Batch], int]

    def __call__(self, events: DataFrame, batch: Batch) -> int:
        batch_events = events.withColumns(
            {BATCH_NUMBER: F.lit(batch.number), BATCH_SIZE: F.lit(batch.size)}
        )
        return self.publish(self.encode(batch_events).drop(*BATCH_COLUMNS), batch)


def json_sink(topic: Topic) -> EventSink:
    """Return a sink that publishes events as keyless JSON messages."""
    return BulkSink(
        partial(encode_events, keep=[BATCH_NUMBER]), topic.prepare, topic.publish
    )


def log_batch(batch: Batch, events: int) -> None:
    _log.info(
        "batch %d of stream %s wrote %d events", batch.number, batch.writer, events
    )


def start_enrichment(
    spark: SparkSession,
    ledger: Topic,
    masters: MasterSource,
    sink: EventSink,
    settings: StreamSettings,
    types: DocumentTypes = STANDARD_TYPES,
    report: Callable[[Batch, int], None] = log_batch,
) -> StreamingQuery:
    """Start a stream that emits one event per ledger message, enriched with master data as of its batch.

    Events are never rewritten. `report` is called with the number of events written by each batch.
    With a `BulkSink`, pending batches share Spark jobs.
    """
    components = {"ledger topic": ledger, "master source": masters, "sink": sink}
    if masters is not None:
        components |= {
            f"{table.name} topic": masters.topics.get(table) for table in MASTER_TABLES
        }
    if missing := [name for name, component in components.items() if component is None]:
        raise ValueError(f"the enrichment stream has no {', no '.join(missing)}")

    batches_within_limit = max(CATCH_UP_LIMIT // settings.intake_limit, 1)
    max_batches = (
        min(batches_within_limit, _MAX_BATCHES_PER_GROUP)
        if isinstance(sink, BulkSink)
        else 1
    )

    def publish_delivery(delivery: Delivery) -> None:
        prepared_snapshot = None
        last_change_index = -math.inf
        prepared_end = 0
        with ExitStack() as stack:
            for index, batch in enumerate(delivery.batches):
                snapshot = masters.current(spark)
                if index and snapshot is not prepared_snapshot:
                    # Invalidate prepared but unpublished batches, which were enriched with stale master data.
                    last_change_index = prepared_end = index
                if index == prepared_end:
                    stack.close()
                    prepared_end += min(
                        1
                        + _LOOKAHEAD_PER_UNCHANGED_BATCH * (index - last_change_index),
                        max_batches,
                    )
                    batch_group, prepared_snapshot = (
                        delivery.batches[index:prepared_end],
                        snapshot,
                    )
                    publishers = stack.enter_context(
                        _prepare_batches(
                            delivery.read(batch_group), batch_group, snapshot, sink
                        )
                    )
                report(batch, next(publishers)(batch))
                delivery.record(batch)

    messages = settings.follow(spark, ledger, max_batches).select(
        *POSITION, "msg_value"
    )
    return start_decoded(
        messages, settings, partial(turnover_lines, types=types), publish_delivery
    )


@contextmanager
def _prepare_batches(
    lines: DataFrame, run: Sequence[Batch], masters: MasterSnapshot, sink: EventSink
) -> Iterator[Iterator[Callable[[Batch], int]]]:
    """Enrich the lines of consecutive batches and yield an iterator with one publish callback per batch."""
    if len(run) == 1:
        yield iter([partial(sink, enrich(lines, masters))])
        return
    events = enrich(lines, masters, keep=[*POSITION, *BATCH_COLUMNS])
    if requires_shuffle(masters):
        # Repartition by batch; otherwise every task would write a small file for every batch.
        salt = F.pmod(
            F.hash(*events.columns), F.lit(math.ceil(run[0].size / _EVENTS_PER_GROUP))
        )
        events = events.repartition(BATCH_NUMBER, salt)
    with sink.prepare(sink.encode(events), run) as staged_batches:
        yield (partial(sink.publish, staged_batch) for staged_batch in staged_batches)
