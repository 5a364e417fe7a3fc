"""Streams that prevent double counting by deduplicating redelivered messages and retracting old row values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.jsontext import digest
from tallyflow.functions.money import coalesce_zero, total
from tallyflow.functions.utc import utc_day
from tallyflow.operators.changes import (
    decode,
    has_image,
    parse_envelopes,
    typed_columns,
)
from tallyflow.operators.turnover import STANDARD_TYPES, DocumentTypes, classify_entries
from tallyflow.schemas import (
    LEDGER,
    MEASURES,
    POSITION,
    POSITION_SCHEMA,
    TIME,
    columns_ddl,
    fields_ddl,
)
from tallyflow.sources.batches import AppendOnlyTable, Batch
from tallyflow.sources.topics import Topic
from tallyflow.sources.versioned import VersionedTable
from tallyflow.streaming.runner import StreamSettings, start_stateful

NET_KEY = ("day", "location_code", "transaction_type")
NET_MEASURES = ("net_sales", "net_purchases", "net_quantity")


def distinct_change_table(path: str) -> AppendOnlyTable:
    return AppendOnlyTable(
        path,
        f"change_lsn string, op string, {fields_ddl(LEDGER.fields)}, {POSITION_SCHEMA}",
    )


def net_turnover_table(path: str) -> VersionedTable:
    key_ddl = "day date, location_code string, transaction_type string"
    return VersionedTable(
        path, f"{key_ddl}, {columns_ddl(NET_MEASURES, 'double')}, net_entries bigint"
    )


def deduplicate_by_digest(df: DataFrame) -> DataFrame:
    """Deduplicate a stream by `digest`, emitting one row in the batch where each digest first appears.

    State never expires, so duplicates are detected however far apart they arrive. This uses an aggregation
    because streaming `dropDuplicates` does no partial aggregation before its shuffle: a message redelivered
    a billion times would overload a single task.
    """
    # In a stream, `current_timestamp` is the batch timestamp and stays the same when the batch is replayed.
    batch_time = F.current_timestamp().alias("seen")
    timestamped = df.select(
        "digest", F.struct(*df.drop("digest").columns).alias("row"), batch_time
    )
    deduplicated = timestamped.groupBy("digest").agg(
        F.min("row").alias("row"), (F.min("seen") == F.max("seen")).alias("new")
    )
    return deduplicated.filter("new").select("row.*")


def start_deduplication(
    spark: SparkSession, ledger: Topic, sink: AppendOnlyTable, settings: StreamSettings
) -> StreamingQuery:
    """Start a stream that appends each distinct ledger change to a `distinct_change_table` exactly once."""
    changes = decode(
        _read_stream_with_digest(spark, ledger, settings), LEDGER.fields
    ).filter(has_image())
    projected = changes.select(
        "digest",
        "change_lsn",
        "op",
        *[field.name for field in LEDGER.fields],
        *POSITION,
    )
    return start_stateful(deduplicate_by_digest(projected), settings, sink.append)


def compute_net_deltas(
    messages: DataFrame, types: DocumentTypes = STANDARD_TYPES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return signed deltas to the daily totals: each message retracts its `before` row and adds its `after` row."""
    weighted_images = [
        F.struct(F.lit(weight).alias("weight"), F.col(image).alias("row"))
        for image, weight in (("before", -1), ("after", 1))
    ]
    entries = (
        parse_envelopes(messages, LEDGER.attributes)
        .select(*keep, F.inline(F.array(*weighted_images)))
        .select(*keep, "weight", *typed_columns(F.col("row"), LEDGER.attributes))
    )
    lines = classify_entries(entries, types, keep=[*keep, "weight"]).filter(
        F.col(TIME).isNotNull()
    )
    measure_aliases = zip(MEASURES, NET_MEASURES, strict=True)
    return lines.withColumn("day", utc_day()).select(
        *keep,
        *NET_KEY,
        *[
            (F.col("weight") * coalesce_zero(measure) + 0.0).alias(name)
            for measure, name in measure_aliases
        ],
        F.col("weight").cast("bigint").alias("net_entries"),
    )


def start_net_turnover(
    spark: SparkSession,
    ledger: Topic,
    totals: VersionedTable,
    settings: StreamSettings,
    types: DocumentTypes = STANDARD_TYPES,
) -> StreamingQuery:
    """Start a stream that maintains a `net_turnover_table`, handling updates, deletes and redelivered messages.

    The table has one row per day, location and type, so it stays small and is fully overwritten.
    Amounts are stored unrounded, which keeps them independent of batch boundaries.
    """

    def apply_deltas(deltas: DataFrame, batch: Batch) -> None:
        version = totals.version(spark)
        updated = (
            version.read()
            .unionByName(deltas)
            .groupBy(*NET_KEY)
            .agg(
                *[total(name).alias(name) for name in NET_MEASURES],
                F.sum("net_entries").alias("net_entries"),
            )
        )
        version.replace(version.partitions, updated, batch)

    deltas = compute_net_deltas(
        _read_stream_with_digest(spark, ledger, settings), types, keep=["digest"]
    )
    # Both deltas of an update share a message digest, so the deduplication key also includes the weight.
    dedup_key = F.concat("digest", F.col("net_entries").cast("string").cast("binary"))
    return start_stateful(
        deduplicate_by_digest(deltas.withColumn("digest", dedup_key)),
        settings,
        apply_deltas,
    )


def _read_stream_with_digest(
    spark: SparkSession, ledger: Topic, settings: StreamSettings
) -> DataFrame:
    """Read the ledger stream and add a `digest` of each payload, so full payloads need not be kept in state."""
    return settings.follow(spark, ledger).withColumn("digest", digest("msg_value"))
