"""Bootstrap a CDC topic with an initial snapshot of an existing table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyflow.functions.money import coalesce_zero
from tallyflow.functions.utc import TimestampLike, timestamp_literal, wall_clock_millis
from tallyflow.operators.changes import SNAPSHOT, get_keyed_changes
from tallyflow.operators.ordering import SlicedWindow
from tallyflow.schemas import SourceTable
from tallyflow.sources.scratch import materialize

_JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}
_EPOCH_MILLIS_CONVERTERS = {
    "timestamp": F.unix_millis,
    "timestamp_ntz": wall_clock_millis,
    "date": lambda day: F.unix_date(day).cast("bigint") * 86_400_000,
}


def build_snapshot_messages(
    df: DataFrame, key_cols: Sequence[str], topic: str
) -> DataFrame:
    """Serialize each row of any table as a snapshot message, with a null key if the table has no key columns.

    Dates and timestamps are encoded as epoch milliseconds, and non-finite numbers as null. Each Spark partition
    maps to its own topic partition, so no shuffle is needed.
    """
    fields = {
        name: _to_wire_format(name, dtype).alias(name) for name, dtype in df.dtypes
    }
    if missing_cols := [name for name in key_cols if name not in fields]:
        raise ValueError(
            f"the table of {topic} has no column {', '.join(missing_cols)}"
        )
    return df.select(
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("msg_partition"),
        (F.monotonically_increasing_id() % 2**33).alias("msg_offset"),
        F.now().alias("msg_time"),
        (
            _message_key([fields[name] for name in key_cols])
            if key_cols
            else F.lit(None).cast("string")
        ).alias("msg_key"),
        _message_value(list(fields.values())).alias("msg_value"),
    )


def read_snapshot(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse messages into `topic`, `msg_key`, `op` and the `schema` columns. Times remain epoch milliseconds."""
    row_schema = StructType(
        [
            StructField(
                f.name,
                (
                    LongType()
                    if f.dataType.simpleString() in _EPOCH_MILLIS_CONVERTERS
                    else f.dataType
                ),
            )
            for f in schema
        ]
    )
    envelope = StructType().add(
        "payload", StructType().add("op", "string").add("after", row_schema)
    )
    payloads_df = messages.select(
        "topic",
        "msg_key",
        F.from_json("msg_value", envelope)["payload"].alias("payload"),
    )
    return payloads_df.select("topic", "msg_key", "payload.op", "payload.after.*")


def seed_topic(
    df: DataFrame,
    changes_df: DataFrame,
    table: SourceTable,
    snapshot_time: TimestampLike,
    partitions: int = 8,
) -> DataFrame:
    """Build the messages for a new topic: a snapshot of the table followed by its subsequent changes.

    Changes keep their payload, partition and order; their offsets are shifted to follow that partition's
    snapshot. A row that changes later is assigned to the partition of its first change, so every consumer
    sees the snapshot first. Other rows are hash-partitioned across `partitions`. Ordering depends on the
    partitions and offsets, so publish the messages to a topic that preserves them, such as a `ParquetTopic`.
    """
    key_col = table.key.name
    fields = [
        _to_wire_format(field.name, field.type).alias(field.source)
        for field in table.fields
    ]
    key_partitions_df = (
        get_keyed_changes(changes_df, [table.key])
        .groupBy(key_col)
        .agg(F.min("msg_partition").alias("home"))
    )
    partition = F.coalesce("home", F.pmod(F.xxhash64(key_col), F.lit(partitions)))
    window = SlicedWindow(["msg_partition"], [key_col])
    sliced_df = window.cut(
        df.join(key_partitions_df, key_col, "left").withColumn(
            "msg_partition", partition
        )
    )
    snapshot_df = window.sum_before(sliced_df, msg_offset=F.lit(1)).select(
        "msg_partition",
        "msg_offset",
        timestamp_literal(snapshot_time).alias("msg_time"),
        _message_key(fields[:1]).alias("msg_key"),
        _message_value(fields).alias("msg_value"),
    )

    first_offsets_df = changes_df.groupBy("msg_partition").agg(
        F.min("msg_offset").alias("first")
    )
    offset_shifts_df = first_offsets_df.join(
        sliced_df.groupBy("msg_partition").count(), "msg_partition", "left"
    ).select("msg_partition", (coalesce_zero("count") - F.col("first")).alias("shift"))
    shifted_df = changes_df.join(
        materialize(offset_shifts_df), "msg_partition"
    ).withColumn("msg_offset", F.col("msg_offset") + F.col("shift"))
    return snapshot_df.unionByName(shifted_df.select(*snapshot_df.columns)).withColumn(
        "topic", F.lit(table.topic)
    )


def _to_wire_format(name: str, dtype: str) -> Column:
    value = F.col(f"`{name.replace('`', '``')}`")
    if dtype in ("float", "double"):
        return F.when(F.abs(value) < math.inf, value.cast(dtype))
    return (
        _EPOCH_MILLIS_CONVERTERS[dtype](value)
        if dtype in _EPOCH_MILLIS_CONVERTERS
        else value
    )


def _message_key(fields: Sequence[Column]) -> Column:
    return F.to_json(F.struct(F.struct(*fields).alias("payload")), _JSON_OPTIONS)


def _message_value(fields: Sequence[Column]) -> Column:
    before = F.lit(None).cast("string").alias("before")
    after = F.struct(*fields).alias("after")
    return F.to_json(
        F.struct(F.struct(before, after, F.lit(SNAPSHOT).alias("op")).alias("payload")),
        _JSON_OPTIONS,
    )
