"""Streaming jobs that publish ledger changes as turnover events and ingest them into the store."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.events import decode_events, encode_events
from tallyflow.operators.semantic import STORE_MODEL, ChartRequest
from tallyflow.operators.store import RollupStore
from tallyflow.operators.turnover import STANDARD_TYPES, DocumentTypes
from tallyflow.plans.store.maintenance import open_store_with_history
from tallyflow.schemas import COUNT, EVENT_COLUMNS, POSITION, POSITION_SCHEMA, TOTALS
from tallyflow.sources.batches import (
    BATCH_COLUMNS,
    BATCH_NUMBER,
    BATCH_SIZE,
    AppendOnlyTable,
)
from tallyflow.sources.landing import LandingZone
from tallyflow.sources.scratch import materialize, new_scratch_path
from tallyflow.sources.topics import JsonLinesTopic, Topic
from tallyflow.streaming.enrichment import (
    BulkSink,
    FullRefreshMasters,
    json_sink,
    start_enrichment,
)
from tallyflow.streaming.ingest import reject_table, start_ingest
from tallyflow.streaming.runner import CATCH_UP_LIMIT, StreamSettings, await_queries
from tallyflow.streaming.service import Service


def turnover_event_stream(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    intake_limit: int = StreamSettings.intake_limit,
    trigger: str = StreamSettings.trigger,
    run_forever: bool = False,
    catch_up: bool = False,
    types: DocumentTypes = STANDARD_TYPES,
) -> DataFrame:
    """Stream the ledger into enriched turnover events, publish them as JSON and return the published events.

    The backlog is processed in back-to-back batches of `intake_limit`, or `CATCH_UP_LIMIT` if `catch_up` is set.
    With `run_forever`, the stream then polls for new messages at each `trigger` interval.
    """
    landing = LandingZone(spark, folder)
    output = output or new_scratch_path(spark, "enrichment")
    _start_publishing(
        landing, output, None, CATCH_UP_LIMIT if catch_up else intake_limit, types
    ).awaitTermination()
    if run_forever:
        _start_publishing(
            landing, output, trigger, intake_limit, types
        ).awaitTermination()
    return _read_events(spark, _event_topic(output))


def turnover_catch_up_stream(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    intake_limit: int = StreamSettings.intake_limit,
    trigger: str | None = None,
    types: DocumentTypes = STANDARD_TYPES,
) -> DataFrame:
    """Process a ledger backlog in log order, in batches of up to `intake_limit`, and return events with batch info."""
    landing = LandingZone(spark, folder)
    output = output or new_scratch_path(spark, "backlog")
    schema = (
        f"{POSITION_SCHEMA}, batch_id bigint, batch_events bigint, msg_value string"
    )
    event_table = AppendOnlyTable(f"{output}/events", schema)

    def encode(events: DataFrame) -> DataFrame:
        batch_metadata = {
            "batch_id": F.col(BATCH_NUMBER),
            "batch_events": F.col(BATCH_SIZE),
        }
        return encode_events(events, keep=[*POSITION, *BATCH_COLUMNS]).withColumns(
            batch_metadata
        )

    settings = StreamSettings(
        f"{output}/checkpoint", trigger, intake_limit, sort_backlog=True
    )
    masters = FullRefreshMasters(landing.masters())
    sink = BulkSink(encode, event_table.prepare, event_table.append)
    start_enrichment(
        spark, landing.ledger, masters, sink, settings, types
    ).awaitTermination()
    messages = event_table.read(spark)
    ids = event_table.batch_numbers(spark)
    batch_ranks = {
        "batch_id": pa.array(ids, pa.int64()),
        "batch_no": pa.array(range(1, len(ids) + 1), pa.int64()),
    }
    batch_lookup = materialize(spark.createDataFrame(pa.table(batch_ranks)).coalesce(1))
    decoded_events = decode_events(messages.join(batch_lookup, "batch_id"))
    return decoded_events.select(*POSITION, "batch_no", "batch_events", *EVENT_COLUMNS)


def live_enrichment_service(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_forever: bool = False,
    trigger: str = StreamSettings.trigger,
    intake_limit: int = StreamSettings.intake_limit,
    types: DocumentTypes = STANDARD_TYPES,
) -> DataFrame:
    """Run the enrichment service, with a one-minute trigger by default, and return the published events.

    The ledger and master topics may receive writes while it runs. Unless `run_forever` is set, it stops
    after the first trigger, which processes the entire backlog.
    """
    landing = LandingZone(spark, folder)
    output = output or new_scratch_path(spark, "service")
    service = Service(
        ledger=landing.ledger,
        masters=landing.masters(),
        events=_event_topic(output),
        state=f"{output}/state",
        trigger=trigger,
        intake_limit=intake_limit,
        sort_backlog=not run_forever,
        document_types=types,
    )
    service.run(
        spark,
        until=lambda queries: not run_forever
        and all(query.lastProgress for query in queries),
    )
    return _read_events(spark, service.events)


def rollup_ingest_stream(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    intake_limit: int = CATCH_UP_LIMIT,
    trigger: str | None = None,
) -> DataFrame:
    """Stream the published events into a new store and return it with partial aggregates merged."""
    output = output or new_scratch_path(spark, "ingest")
    store = RollupStore.open(spark, f"{output}/store")
    _start_ingest(
        spark, LandingZone(spark, folder).feed, store, output, trigger, intake_limit
    ).awaitTermination()
    return store.read_merged(spark)


def rollup_store_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    intake_limit: int = CATCH_UP_LIMIT,
    trigger: str | None = None,
) -> DataFrame:
    """Upsert the published events into a store seeded with history and return it with partial aggregates merged."""
    landing = LandingZone(spark, folder)
    output = output or new_scratch_path(spark, "upsert")
    store = open_store_with_history(landing, f"{output}/store")
    _start_ingest(
        spark, landing.feed, store, output, trigger, intake_limit, merge=True
    ).awaitTermination()
    return store.read_merged(spark)


def ledger_to_dashboard(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    intake_limit: int = CATCH_UP_LIMIT,
    trigger: str | None = None,
    types: DocumentTypes = STANDARD_TYPES,
) -> DataFrame:
    """Stream CDC topics through JSON events into the store and return monthly turnover by category and country."""
    output = output or new_scratch_path(spark, "flow")
    store = RollupStore.open(spark, f"{output}/store")
    publish_query = _start_publishing(
        LandingZone(spark, folder), output, trigger, intake_limit, types
    )
    if not trigger:
        publish_query.awaitTermination()
    await_queries(
        publish_query,
        _start_ingest(
            spark, _event_topic(output), store, output, trigger, intake_limit
        ),
    )
    request = ChartRequest(
        metrics=[*TOTALS, COUNT, "documents"],
        dimensions=["item_category_name", "customer_country", "transaction_type"],
        grain="month",
    )
    return STORE_MODEL.answer(store.read(spark), request)


def _event_topic(output: str) -> Topic:
    return JsonLinesTopic(f"{output}/events")


def _start_publishing(
    landing: LandingZone,
    output: str,
    trigger: str | None,
    intake_limit: int,
    types: DocumentTypes,
) -> StreamingQuery:
    topic = _event_topic(output)
    topic.create(landing.spark)
    settings = StreamSettings(f"{output}/checkpoints/enrichment", trigger, intake_limit)
    masters = FullRefreshMasters(landing.masters())
    return start_enrichment(
        landing.spark, landing.ledger, masters, json_sink(topic), settings, types
    )


def _read_events(spark: SparkSession, topic: Topic) -> DataFrame:
    return decode_events(topic.read(spark)).select(*EVENT_COLUMNS)


def _start_ingest(
    spark: SparkSession,
    feed: Topic,
    store: RollupStore,
    output: str,
    trigger: str | None,
    intake_limit: int,
    merge: bool = False,
) -> StreamingQuery:
    settings = StreamSettings(f"{output}/checkpoints/ingest", trigger, intake_limit)
    return start_ingest(
        spark, feed, store, reject_table(f"{output}/rejects"), settings, merge
    )
