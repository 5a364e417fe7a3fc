"""Streaming jobs that consume the CDC topics to maintain tables other than the rollup store."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.money import cents
from tallyflow.operators.changes import is_delete
from tallyflow.operators.replica import ledger_replica, master_replica
from tallyflow.schemas import (
    CAPTURED_TABLES,
    CUSTOMER,
    MASTER_TABLES,
    POSITION,
    Field,
    SourceTable,
)
from tallyflow.sources.landing import CHANGE_ARCHIVES, LandingZone
from tallyflow.sources.scratch import new_scratch_path
from tallyflow.streaming.corrections import (
    distinct_change_table,
    net_turnover_table,
    start_deduplication,
    start_net_turnover,
)
from tallyflow.streaming.mirrors import RECORD_KEY, Mirror, start_mirroring
from tallyflow.streaming.monitoring import intake_table, start_intake_monitor
from tallyflow.streaming.replicas import start_ledger_upserts, start_master_upserts
from tallyflow.streaming.routing import ChangeTables, start_routing
from tallyflow.streaming.runner import CATCH_UP_LIMIT, StreamSettings
from tallyflow.streaming.waiting import LateCustomerBuffer, start_late_customer_buffer

# Either default topic names, or a mapping from custom topic names to the source tables they capture.
Topics = Sequence[str] | Mapping[str, str]

MIRROR_TARGETS = {
    "erp.value_entry": "ledger",
    "erp.item": "articles",
    "erp.customer": "partners",
    "erp.vendor": "partners",
    "erp.payment_terms": "terms",
    "cdc.depot-2.Stock_Move": "moves",
}
MIRROR_FIELDS = {
    "ledger": [("Document No_", "label")],
    "partners": [("Name", "label")],
    **dict.fromkeys(["articles", "terms", "moves"], [("Description", "label")]),
}


def change_topic_routing(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    topics: Topics = tuple(table.topic for table in CAPTURED_TABLES),
    intake_limit: int = CATCH_UP_LIMIT,
    trigger: str | None = None,
) -> DataFrame:
    """Route CDC messages to a typed table for each of `topics` and return statistics for every topic seen.

    To use custom topic names, pass a mapping from topic to source table, such as `{"prod.Item": "item"}`.
    """
    landing = LandingZone(spark, folder)
    output = output or new_scratch_path(spark, "routing")
    tables = ChangeTables(output, _resolve_source_tables(topics, CAPTURED_TABLES))
    sources = [landing.archive(name) for name in CHANGE_ARCHIVES]
    settings = StreamSettings(f"{output}/checkpoint", trigger, intake_limit)
    start_routing(spark, sources, tables, settings).awaitTermination()

    topic_dfs = [
        tables.of(table)
        .read(spark)
        .select(
            F.lit(table.topic).alias("topic"),
            "op",
            F.col(table.key.name).cast("string").alias("key"),
        )
        for table in tables.captured
    ]
    write_stats = (
        reduce(DataFrame.unionByName, topic_dfs)
        .groupBy("topic")
        .agg(
            F.count("*").alias("rows_written"),
            F.count_if(is_delete()).alias("deletes"),
            F.count_distinct("key").alias("record_keys"),
        )
    )
    is_captured = F.col("topic").isin(*topics).alias("captured")
    message_counts = (
        tables.tally.read(spark)
        .groupBy("topic")
        .agg(is_captured, F.sum("messages").alias("messages"))
    )
    return message_counts.join(write_stats, "topic", "left").fillna(0)


def master_replica_stream(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    topics: Topics = tuple(table.topic for table in MASTER_TABLES),
    keep_deleted: bool = True,
    intake_limit: int = CATCH_UP_LIMIT,
    trigger: str | None = None,
) -> DataFrame:
    """Incrementally upsert master data changes into a single replica table and return it.

    Use a separate `output` for each set of `topics`.
    """
    output = output or new_scratch_path(spark, "masters")
    replica = master_replica(f"{output}/replica")
    sources = LandingZone(spark, folder).masters(
        *_resolve_source_tables(topics, MASTER_TABLES)
    )
    settings = StreamSettings(f"{output}/checkpoint", trigger, intake_limit)
    start_master_upserts(spark, sources, replica, settings).awaitTermination()
    return replica.records(spark) if keep_deleted else replica.live(spark)


def ledger_replica_stream(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    intake_limit: int = CATCH_UP_LIMIT,
    trigger: str | None = None,
) -> DataFrame:
    """Upsert the ledger's change stream into a replica table and return its non-deleted entries."""
    output = output or new_scratch_path(spark, "ledger")
    replica = ledger_replica(f"{output}/replica")
    settings = StreamSettings(f"{output}/checkpoint", trigger, intake_limit)
    start_ledger_upserts(
        spark, LandingZone(spark, folder).ledger, replica, settings
    ).awaitTermination()
    return replica.live(spark)


def net_turnover_stream(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    intake_limit: int = CATCH_UP_LIMIT,
    trigger: str | None = None,
) -> DataFrame:
    """Maintain daily turnover by location and type, accounting for updates, deletes and redelivered messages."""
    output = output or new_scratch_path(spark, "netting")
    totals = net_turnover_table(f"{output}/totals")
    settings = StreamSettings(f"{output}/checkpoint", trigger, intake_limit)
    start_net_turnover(
        spark, LandingZone(spark, folder).ledger, totals, settings
    ).awaitTermination()
    return totals.read(spark).withColumns(
        {name: cents(F.col(name)) for name in ("net_sales", "net_purchases")}
    )


def resent_change_dedup_stream(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    intake_limit: int = CATCH_UP_LIMIT,
    trigger: str | None = None,
) -> DataFrame:
    """Deduplicate ledger changes, since the CDC connector redelivers messages after a restart."""
    output = output or new_scratch_path(spark, "distinct")
    sink = distinct_change_table(f"{output}/changes")
    settings = StreamSettings(f"{output}/checkpoint", trigger, intake_limit)
    start_deduplication(
        spark, LandingZone(spark, folder).ledger, sink, settings
    ).awaitTermination()
    return sink.read(spark).select(
        "change_lsn",
        "op",
        "entry_no",
        "posting_date",
        "document_type",
        "sales_amount",
        *POSITION,
    )


def intake_windows_stream(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    intake_limit: int = CATCH_UP_LIMIT,
    trigger: str | None = None,
) -> DataFrame:
    """Count ledger messages by kind in one-hour windows that slide every 15 minutes."""
    output = output or new_scratch_path(spark, "intake")
    windows = intake_table(f"{output}/windows")
    settings = StreamSettings(f"{output}/checkpoint", trigger, intake_limit)
    start_intake_monitor(
        spark, LandingZone(spark, folder).ledger, windows, settings
    ).awaitTermination()
    return windows.read(spark)


def mapped_topic_mirror_stream(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    targets: Mapping[str, str] = MIRROR_TARGETS,
    fields: Mapping[str, Sequence[Sequence[str]]] = MIRROR_FIELDS,
    intake_limit: int = CATCH_UP_LIMIT,
    trigger: str | None = None,
) -> DataFrame:
    """Mirror arbitrary CDC topics into current-state tables and return the union of their records.

    `targets` maps each topic to its target table. `fields` maps each table to its field definitions:
    the source field name, the column name and an optional type (string by default).
    """
    landing = LandingZone(spark, folder)
    output = output or new_scratch_path(spark, "mirror")
    schemas = {table: [Field(*field) for field in fields[table]] for table in fields}
    mirror = Mirror(f"{output}/tables", targets, schemas)
    settings = StreamSettings(f"{output}/checkpoint", trigger, intake_limit)
    start_mirroring(
        spark, [landing.archive(name) for name in CHANGE_ARCHIVES], mirror, settings
    ).awaitTermination()
    table_dfs = [
        mirror.replica(table).live(spark).withColumn("target_table", F.lit(table))
        for table in mirror.tables
    ]
    columns = dict.fromkeys(
        field.name for table in mirror.tables for field in mirror.fields[table]
    )
    records = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs
    )
    return records.select(*RECORD_KEY, "target_table", *columns, *POSITION)


def sales_await_customer_stream(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    wait_hours: float = 168,
    intake_limit: int = CATCH_UP_LIMIT,
    trigger: str | None = None,
) -> DataFrame:
    """Buffer each sale until its customer record arrives, for at most `wait_hours`, and return the emitted lines."""
    landing = LandingZone(spark, folder)
    output = output or new_scratch_path(spark, "waiting")
    buffer = LateCustomerBuffer(output, timedelta(hours=wait_hours))
    customers = landing.masters(CUSTOMER)[CUSTOMER]
    settings = StreamSettings(f"{output}/checkpoint", trigger, intake_limit)
    start_late_customer_buffer(
        spark, landing.ledger, customers, buffer, settings
    ).awaitTermination()
    buffer.release_all(spark)
    return buffer.read(spark)


def _resolve_source_tables(
    topics: Topics, tables: Sequence[SourceTable]
) -> list[SourceTable]:
    if isinstance(topics, Mapping):
        overrides = {name: topic for topic, name in topics.items()}
        selected = [
            replace(table, own_topic=overrides[table.name])
            for table in tables
            if table.name in overrides
        ]
    else:
        selected = [table for table in tables if table.topic in topics]
    if not selected or len(selected) < len(set(topics)):
        default_topics, names = (
            ", ".join(getattr(table, attr) for table in tables)
            for attr in ("topic", "name")
        )
        raise ValueError(
            f"choose topics from {default_topics}, or map each of your own to another one of {names}"
        )
    return selected
