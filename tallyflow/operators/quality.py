"""Data quality checks on raw topics: invalid messages, schema drift, offset gaps and missing changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.jsontext import (
    STRING_MARKER,
    digest,
    mark_strings,
    parse_object,
)
from tallyflow.operators.changes import (
    UPDATE,
    envelope_type,
    has_image,
    may_have_op,
    parse_envelopes,
    typed_columns,
)
from tallyflow.operators.ordering import SlicedWindow
from tallyflow.schemas import LEDGER, POSITION, Field, SourceTable
from tallyflow.sources.scratch import materialize

# Offsets are unique within a partition, so at most this many offset runs can start in one block.
OFFSET_BLOCK = 1 << 16

# Maps a JSON value's first character to its type, after strings are marked. Anything else is a number.
_JSON_KINDS = {
    STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def with_ledger_reject_reason(messages: DataFrame) -> DataFrame:
    """Add the first `reason` a ledger message is rejected for turnover, or null if it is valid.

    The reasons are tombstone, not_json, no_image, wrong_type and no_posting_date. A posting date
    outside the years 1 to 9999 is treated as missing, as it is when the message is decoded.
    """
    (posting_date,) = typed_columns(F.col("image"), LEDGER.pick("posting_date"))
    numeric_fields = [field for field in LEDGER.attributes if field.type != "string"]
    reason = (
        F.when(F.col("msg_value").isNull(), "tombstone")
        .when(~F.col("is_json"), "not_json")
        .when(~has_image(), "no_image")
        .when(
            F.when(F.col("mistyped"), _has_type_mismatch(numeric_fields)), "wrong_type"
        )
        .when(posting_date.isNull(), "no_posting_date")
    )
    return parse_envelopes(messages, numeric_fields).select(
        *messages.columns, reason.alias("reason")
    )


def _has_type_mismatch(fields: Sequence[Field]) -> Column:
    """Check whether any field is null in the typed image but non-null when parsed as a string."""
    string_envelope = F.from_json(
        "msg_value", envelope_type(replace(field, type="string") for field in fields)
    )

    def has_unparsed_field(envelope: Column) -> Column:
        raw_image = F.coalesce(
            envelope["payload"]["after"], envelope["payload"]["before"]
        )
        return reduce(
            or_,
            [
                raw_image[f.source].isNotNull() & F.col("image")[f.source].isNull()
                for f in fields
            ],
        )

    return F.exists(F.array(string_envelope), has_unparsed_field)


def extract_field_changes(messages: DataFrame, table: SourceTable) -> DataFrame:
    """Return one row per update and changed attribute, with the old and new values.

    Strings go in `old_text` and `new_text`; numbers and raw time values go in `old_number` and `new_number`.
    """

    def diff_field(field: Field) -> Column:
        old = F.col("before")[field.source]
        new = F.col("after")[field.source]
        nulls = (F.lit(None), F.lit(None))
        texts, numbers = (
            ((old, new), nulls) if field.type == "string" else (nulls, (old, new))
        )
        diff = F.struct(
            F.lit(field.source).alias("field_name"),
            F.col("after")[table.key.source].alias(table.key.name),
            texts[0].cast("string").alias("old_text"),
            texts[1].cast("string").alias("new_text"),
            numbers[0].cast("double").alias("old_number"),
            numbers[1].cast("double").alias("new_number"),
        )
        return F.when(~old.eqNullSafe(new), diff)

    updates = parse_envelopes(
        messages.filter(may_have_op(UPDATE)), table.fields
    ).filter(
        (F.col("op") == UPDATE)
        & F.col("before").isNotNull()
        & F.col("after").isNotNull()
    )
    field_diffs = F.array_compact(
        F.array(*[diff_field(field) for field in table.attributes])
    )
    return updates.select(*POSITION, F.inline(field_diffs))


def find_chain_breaks(messages: DataFrame, table: SourceTable) -> DataFrame:
    """Find changes whose `before` image differs from the `after` image of the key's previous change.

    `fault` is unseen_row (no previous `after` image), unretracted_row (there is one, but `before` is
    null) or different_row. Redelivered messages are deduplicated, keeping the earliest position.
    """
    key = table.key.name

    def hash_image(side: str) -> Column:
        values = [
            F.col(side)[f.source] + 0.0 if f.type == "double" else F.col(side)[f.source]
            for f in table.fields
        ]
        return F.when(
            F.col(side).isNotNull(), digest(F.to_json(F.struct(*values)))
        ).alias(side)

    changes = (
        parse_envelopes(messages, table.fields)
        .withColumn(key, F.col("image")[table.key.source])
        .dropna(subset=[key])
        .groupBy(
            digest("msg_value"), key, "op", hash_image("before"), hash_image("after")
        )
        .agg(F.min(F.struct(*POSITION)).alias("position"))
        .select("position.*", key, "op", "before", "after")
    )
    window = SlicedWindow([key], POSITION)
    lagged_df = window.last_before(
        window.cut(changes), previous=F.struct("after", *POSITION)
    )
    actual = F.col("before")
    expected = F.col("previous.after")
    fault = (
        F.when(expected.isNull(), "unseen_row")
        .when(actual.isNull(), "unretracted_row")
        .otherwise("different_row")
    )
    return lagged_df.filter(~actual.eqNullSafe(expected)).select(
        *POSITION,
        key,
        "op",
        fault.alias("fault"),
        F.col("previous.msg_partition").alias("previous_partition"),
        F.col("previous.msg_offset").alias("previous_offset"),
    )


def profile_image_fields(messages: DataFrame) -> DataFrame:
    """Compute the frequency and the first and last seen times per topic, image field and JSON type.

    A field that is duplicated within an image is counted once, using its last value.
    """
    schema_counts = materialize(_count_image_schemas(messages))
    first_char = F.substr(
        "starts",
        -F.array_position(F.reverse("names"), F.col("name")).cast("int"),
        F.lit(1),
    )
    json_kind = F.coalesce(
        *[F.when(first_char == char, name) for char, name in _JSON_KINDS.items()],
        F.lit("number"),
    )
    profile = (
        schema_counts.withColumn("name", F.explode(F.array_distinct("names")))
        .groupBy(
            "topic",
            F.substr("name", F.lit(2)).alias("field_name"),
            json_kind.alias("json_kind"),
        )
        .agg(
            F.sum("images").alias("images"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )
    topic_totals = schema_counts.groupBy("topic").agg(
        F.sum("images").alias("all_images")
    )
    share = F.col("images") / F.col("all_images")
    return (
        profile.join(topic_totals, "topic")
        .withColumn("share", share)
        .drop("all_images")
    )


def _count_image_schemas(messages: DataFrame) -> DataFrame:
    """Count images by marked field `names` and their values' first characters (`starts`), both low-cardinality."""
    payload, before, after = (
        STRING_MARKER + name for name in ("payload", "before", "after")
    )
    payload_schema = (
        f"struct<`{before}`: map<string, string>, `{after}`: map<string, string>>"
    )
    parsed = parse_object(
        mark_strings(F.col("msg_value")), f"struct<`{payload}`: {payload_schema}>"
    )
    image = F.coalesce(
        F.col("document")[payload][after], F.col("document")[payload][before]
    )
    first_chars = F.array_join(
        F.transform(F.map_values(image), lambda value: F.substring(value, 1, 1)),
        "",
        "n",
    )
    return (
        messages.select("topic", "msg_time", parsed)
        .filter(image.isNotNull())
        .withColumns(
            {
                "names": F.map_keys(image),
                "starts": F.translate(first_chars, "-123456789", "0" * 10),
            }
        )
        .groupBy("topic", "names", "starts")
        .agg(
            F.count("*").alias("images"),
            F.min("msg_time").alias("first"),
            F.max("msg_time").alias("last"),
        )
    )


def find_offset_gaps(
    messages: DataFrame, log_keys: Sequence[str], block: int = OFFSET_BLOCK
) -> DataFrame:
    """Find the ranges of missing offsets in each log, as identified by the `log_keys` columns.

    A topic partition can hold billions of messages, so runs of consecutive offsets are compared
    with adjacent runs within fixed-size offset blocks, and only each block's first and last
    offsets are compared across blocks.
    """
    runs = _find_offset_runs(messages, log_keys).withColumn(
        "block", F.expr(f"first.msg_offset div {int(block)}")
    )
    block_bounds = runs.groupBy(*log_keys, "block").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )

    def pair_adjacent_ranges(ranges: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy("first.msg_offset")
        return ranges.select(
            *log_keys,
            F.lag("last").over(window).alias("lower"),
            F.col("first").alias("upper"),
        )

    lower = F.col("lower.msg_offset")
    upper = F.col("upper.msg_offset")
    return (
        pair_adjacent_ranges(runs, *log_keys, "block")
        .unionByName(pair_adjacent_ranges(block_bounds, *log_keys))
        .filter(upper - lower > 1)
        .select(
            *log_keys,
            (lower + 1).alias("first_missing"),
            (upper - 1).alias("last_missing"),
            (upper - lower - 1).alias("missing"),
            F.col("lower.msg_time").alias("time_before"),
            F.col("upper.msg_time").alias("time_after"),
        )
    )


def _find_offset_runs(messages: DataFrame, log_keys: Sequence[str]) -> DataFrame:
    """Return the `first` and `last` message of each run of consecutive offsets read by one task.

    Within a run, the offset minus the row number in the sorted task is constant (gaps and islands).
    Grouping by that difference lets each task reduce its messages to a few runs before the shuffle.
    """

    def build_bound(agg_fn, agg_by_fn) -> Column:
        return F.struct(
            agg_fn("msg_offset").alias("msg_offset"),
            agg_by_fn("msg_time", "msg_offset").alias("msg_time"),
        )

    return materialize(
        messages.select(*log_keys, "msg_offset", "msg_time")
        .sortWithinPartitions(*log_keys, "msg_offset")
        .withColumns(
            {
                "task": F.spark_partition_id(),
                "run": F.col("msg_offset") - F.monotonically_increasing_id(),
            }
        )
        .groupBy(*log_keys, "task", "run")
        .agg(
            build_bound(F.min, F.min_by).alias("first"),
            build_bound(F.max, F.max_by).alias("last"),
        )
        .drop("task", "run")
    )
