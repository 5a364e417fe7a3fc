"""Decode change data capture (CDC) messages and deduplicate them to the latest row per key.

A change message is `{"payload": {"before": row, "after": row, "op": ...}}`. Its row *image* is
`after`, falling back to `before` when `after` is null, as in a delete.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.jsontext import parse_message, unicode_escape
from tallyflow.schemas import POSITION, Field

SNAPSHOT = "r"
CREATE = "c"
UPDATE = "u"
DELETE = "d"

# Valid timestamp range (years 1 to 9999) in epoch milliseconds, inclusive.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
_OFFSET_BLOCK = 1 << 12


def envelope_type(fields: Iterable[Field]) -> str:
    """Return the DDL type of a change message whose rows have the given fields."""
    wire_types = {field.source: field.wire_type for field in fields}
    row_type = (
        "struct<"
        + ", ".join(f"`{name}`: {data_type}" for name, data_type in wire_types.items())
        + ">"
    )
    payload_type = f"struct<before: {row_type}, after: {row_type}, op: string, source: struct<change_lsn: string>>"
    return f"struct<payload: {payload_type}>"


def parse_envelopes(messages: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Parse each message once. Malformed input yields nulls instead of errors or dropped rows.

    Adds `is_json`, `mistyped`, `op`, `change_lsn`, the `before`, `after` and `image` structs with
    their wire types, and `image_side`, which is null for a message without a row image.
    """
    payload = F.col("document.payload")
    before = payload["before"]
    after = payload["after"]
    return messages.select("*", parse_message(envelope_type(fields))).select(
        *messages.columns,
        F.col("document").isNotNull().alias("is_json"),
        "mistyped",
        payload["op"].alias("op"),
        payload["source"]["change_lsn"].alias("change_lsn"),
        before.alias("before"),
        after.alias("after"),
        F.coalesce(after, before).alias("image"),
        F.when(after.isNotNull(), "after")
        .when(before.isNotNull(), "before")
        .alias("image_side"),
    )


def typed_columns(row: Column, fields: Iterable[Field]) -> list[Column]:
    """Convert the fields of a source row to their target column names and types."""

    def convert_field(field: Field) -> Column:
        value = row[field.source]
        if field.type == "timestamp":
            return F.timestamp_millis(F.when(value.between(*_MILLIS_RANGE), value))
        return value

    return [convert_field(field).alias(field.name) for field in fields]


def decode(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add `op`, `change_lsn`, `image_side` and the typed row image fields to each message."""
    return parse_envelopes(messages, fields).select(
        *messages.columns,
        "op",
        "change_lsn",
        "image_side",
        *typed_columns(F.col("image"), fields),
    )


def may_have_op(op: str) -> Column:
    """Build a pre-filter that is false only for raw messages that cannot have this `op`, to skip parsing them."""
    raw_value = F.col("msg_value")
    return raw_value.contains(f'"{op}"') | raw_value.contains(f'"{unicode_escape(op)}"')


def has_image() -> Column:
    return F.col("image_side").isNotNull()


def is_delete() -> Column:
    return F.col("op").eqNullSafe(DELETE)


def get_keyed_changes(messages: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return row images with a non-null key (the first field), plus their `deleted` flag and log position."""
    column_names = [field.name for field in fields]
    changes = decode(messages, fields).filter(F.col(column_names[0]).isNotNull())
    return changes.select(*column_names, is_delete().alias("deleted"), *POSITION)


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key by log position, regardless of physical row order.

    Uses an aggregation instead of a window so that each task reduces a hot key to one row
    before the shuffle.
    """
    value_cols = [name for name in changes.columns if name not in keys]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*POSITION)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*changes.columns)


def filter_new_messages(messages: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the messages whose log position is not already in `loaded`.

    Counts and checksums are compared per offset block, which reads only the two position columns. Message values
    are then read and anti-joined only from each partition's first mismatched block onward.
    """
    if loaded.isEmpty():
        return messages
    offset = F.col("msg_offset")
    positions = messages.select(*POSITION, F.lit(1).alias("due")).union(
        loaded.select(*POSITION, F.lit(-1))
    )
    blocks = positions.groupBy(
        "msg_partition", (offset - F.pmod(offset, _OFFSET_BLOCK)).alias("start")
    )
    block_diffs = blocks.agg(
        F.sum("due").alias("due"), F.bit_xor(F.xxhash64(offset)).alias("unpaired")
    )
    starts = (
        block_diffs.filter((F.col("due") != 0) | (F.col("unpaired") != 0))
        .groupBy("msg_partition")
        .min("start")
    )
    in_tail = _any_of(
        [
            (F.col("msg_partition") == partition) & (offset >= start)
            for partition, start in starts.collect()
        ]
    )
    return messages.filter(in_tail).join(
        loaded.filter(in_tail), list(POSITION), "left_anti"
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions in a balanced OR tree, since a chain of thousands would overflow the optimiser's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
