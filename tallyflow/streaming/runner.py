"""Shared stream settings and batch dispatch that enforces the intake limit."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import dropwhile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.ordering import SortedChunks
from tallyflow.schemas import POSITION
from tallyflow.session import SMALL_SPLIT_SETTINGS, scoped_defaults
from tallyflow.sources.batches import (
    BATCH_COLUMNS,
    BATCH_NUMBER,
    Batch,
    write_and_count,
)
from tallyflow.sources.files import HadoopFileSystem
from tallyflow.sources.scratch import cached, temporary_steps
from tallyflow.sources.topics import Topic

BatchHandler = Callable[[DataFrame, Batch], object]
# Produces exactly one row per message.
Decoder = Callable[[DataFrame], DataFrame]

# Large enough to keep a cluster busy, small enough to cache or to reprocess after a failure.
CATCH_UP_LIMIT = 50_000_000

# Size of the batch number range reserved for each delivery (Spark micro-batch).
_BATCHES_PER_DELIVERY = 10**9
# Stored decoded rows are far smaller than the output they produce, so keep input partitions small.
_DECODED_DEFAULTS = {
    "spark.sql.files.maxRecordsPerFile": "100000",
    "spark.sql.files.maxPartitionBytes": "6m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Counting the keys in state would cost a lookup before every write.
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """The checkpoint location, trigger interval and batch size limit of a stream.

    Without a `trigger`, the stream processes all available messages and stops. Each batch holds at most
    `intake_limit` messages. With `sort_backlog`, the entire backlog is read as one delivery, so batches
    follow log order even if a topic's files do not.
    """

    checkpoint: str
    trigger: str | None = "1 minute"
    intake_limit: int = 10_000
    sort_backlog: bool = False

    def __post_init__(self):
        if not self.checkpoint:
            raise ValueError("a stream needs a checkpoint folder")
        if not self.intake_limit or self.intake_limit < 1:
            raise ValueError("the intake limit must be at least 1")

    @classmethod
    def catch_up(cls, checkpoint: str) -> StreamSettings:
        """Return settings that process a backlog of any size in large batches for maximum throughput."""
        return cls(checkpoint, trigger=None, intake_limit=CATCH_UP_LIMIT)

    def follow(
        self, spark: SparkSession, topic: Topic, batches_per_delivery: int = 1
    ) -> DataFrame:
        """Read a topic as a stream, with deliveries sized according to these settings.

        Without a trigger, batches run back to back, so a delivery may hold `batches_per_delivery` of them.
        """
        num_batches = 1 if self.trigger else batches_per_delivery
        return topic.stream(
            spark, None if self.sort_backlog else self.intake_limit * num_batches
        )


@dataclass(frozen=True)
class Delivery:
    """The pending batches of one Spark micro-batch, in log order.

    `read` returns the rows of consecutive batches, including `BATCH_COLUMNS` if there is more than one.
    `record` marks a batch as complete and must be called before the next one is published.
    """

    batches: Sequence[Batch]
    read: Callable[[Sequence[Batch]], DataFrame]
    record: Callable[[Batch], None] = lambda _: None


def start_stateless(
    messages: DataFrame,
    settings: StreamSettings,
    handle: BatchHandler,
    decode: Decoder | None = None,
) -> StreamingQuery:
    """Start a stateless stream that calls `handle` for each non-empty batch.

    Messages are counted first, so decode them in `handle`. Alternatively, pass `decode`: counting then needs
    no separate pass, and `handle` receives decoded rows that it can read more than once.
    """
    if decode:
        return start_decoded(
            messages, settings, decode, partial(_process_sequentially, handle)
        )
    return _start_query(
        messages,
        settings,
        "append",
        partial(_dispatch_delivery, settings, partial(_process_sequentially, handle)),
    )


def start_decoded(
    messages: DataFrame,
    settings: StreamSettings,
    decode: Decoder,
    handle: Callable[[Delivery], None],
) -> StreamingQuery:
    """Start a stateless stream that calls `handle` for each decoded delivery, so its batches can share work.

    Every action would otherwise refetch the whole delivery, so messages are fetched and decoded once, and the much
    smaller decoded rows are counted, sorted and processed. They are persisted to executor disk because a delivery
    can be arbitrarily large.
    """

    def decode_and_dispatch(micro_batch_df: DataFrame, delivery: Batch) -> None:
        rows = decode(micro_batch_df).persist(StorageLevel.DISK_ONLY)
        try:
            _dispatch_delivery(settings, handle, rows, delivery, decoded=True)
        finally:
            rows.unpersist()

    return _start_query(messages, settings, "append", decode_and_dispatch)


def start_stateful(
    rows: DataFrame, settings: StreamSettings, handle: BatchHandler
) -> StreamingQuery:
    """Start a stateful stream that calls `handle` with the rows added or updated by each batch.

    These streams accept arbitrarily late messages, so they have no watermark. State therefore grows without
    bound and is kept in RocksDB rather than on the heap, unless the session configures a state store.
    """

    def cache_and_dispatch(micro_batch_df: DataFrame, delivery: Batch) -> None:
        # Computing the rows commits state, so compute them exactly once, even if the sink already has them.
        with cached(micro_batch_df) as changed:
            _dispatch_delivery(
                settings, partial(_process_sequentially, handle), changed, delivery
            )

    with scoped_defaults(rows.sparkSession, _STATE_DEFAULTS):
        return _start_query(rows, settings, "update", cache_and_dispatch)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and propagate its exception."""
    try:
        while not all([query.awaitTermination(0.1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _process_sequentially(handle: BatchHandler, delivery: Delivery) -> None:
    for batch in delivery.batches:
        handle(delivery.read([batch]), batch)
        delivery.record(batch)


def _dispatch_delivery(
    settings: StreamSettings,
    handle: Callable[[Delivery], None],
    rows: DataFrame,
    delivery: Batch,
    decoded: bool = False,
) -> None:
    """Dispatch a delivery as one batch, or as several in log order if it exceeds the intake limit.

    The limit is checkpointed up front, and each batch on completion. After a restart, the delivery is therefore
    split at the same boundaries even if the settings have changed, and resumes at the first incomplete batch.
    """
    if not (row_count := _populate_cache_and_count(rows) if decoded else rows.count()):
        return
    fs = HadoopFileSystem(rows.sparkSession, settings.checkpoint)
    limit_path = f"{settings.checkpoint}/batches/{delivery.number}"
    fs.publish_text(limit_path, str(settings.intake_limit))
    limit = int(fs.read_text(limit_path))
    first_batch_number = delivery.number * _BATCHES_PER_DELIVERY
    if row_count <= limit:
        handle(
            Delivery(
                [Batch(delivery.writer, first_batch_number, row_count)], lambda _: rows
            )
        )
        return

    def get_marker_path(batch: Batch) -> str:
        return f"{limit_path}.{batch.number - first_batch_number}"

    with temporary_steps(rows.sparkSession), scoped_defaults(
        rows.sparkSession, _DECODED_DEFAULTS if decoded else {}
    ):
        chunks = _split_into_chunks(rows, limit)
        if decoded:
            # Release the cache, since only the sorted copy is read from here on.
            rows.unpersist()

        def read_batches(batch_group: Sequence[Batch]) -> DataFrame:
            df = chunks.read(
                batch_group[0].number - first_batch_number,
                batch_group[-1].number - first_batch_number + 1,
                *BATCH_COLUMNS,
            )
            if len(batch_group) == 1:
                return df.drop(*BATCH_COLUMNS)
            return df.withColumn(BATCH_NUMBER, F.col(BATCH_NUMBER) + first_batch_number)

        batches = [
            Batch(delivery.writer, first_batch_number + index, size)
            for index, size in enumerate(chunks.counts)
        ]
        pending = list(
            dropwhile(lambda batch: fs.exists(get_marker_path(batch)), batches)
        )
        handle(
            Delivery(
                pending,
                read_batches,
                lambda batch: fs.write_text(get_marker_path(batch), ""),
            )
        )


def _populate_cache_and_count(rows: DataFrame) -> int:
    """Populate the cache and count the rows in one pass. `count` would populate it first and then scan it."""
    return write_and_count(
        rows.select(), lambda df: df.write.format("noop").save(mode="append")
    )


def _split_into_chunks(rows: DataFrame, limit: int) -> SortedChunks:
    # Rows without log positions are sorted by their values, which is equally deterministic.
    sort_columns = list(
        dict.fromkeys(
            name for name in (*POSITION, *rows.columns) if name in rows.columns
        )
    )
    return SortedChunks(rows, sort_columns, limit)


def _start_query(
    rows: DataFrame, settings: StreamSettings, output_mode: str, handle: BatchHandler
) -> StreamingQuery:
    def process_micro_batch(micro_batch_df: DataFrame, batch_id: int) -> None:
        # The query ID and batch IDs are stable for the lifetime of the checkpoint.
        query_id = micro_batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handle(micro_batch_df, Batch(query_id, batch_id))

    trigger = (
        {"processingTime": settings.trigger}
        if settings.trigger
        else {"availableNow": True}
    )
    writer = (
        rows.writeStream.outputMode(output_mode)
        .option("checkpointLocation", settings.checkpoint)
        .trigger(**trigger)
    )
    # A streaming query keeps the session configuration it was started with.
    with scoped_defaults(rows.sparkSession, SMALL_SPLIT_SETTINGS):
        return writer.foreachBatch(process_micro_batch).start()
