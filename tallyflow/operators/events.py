"""JSON serialization and deserialization of turnover events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.generators import evaluate_once
from tallyflow.functions.jsontext import parse_message
from tallyflow.functions.utc import parse_iso_time
from tallyflow.schemas import DIMENSIONS, EVENT_COLUMNS, MEASURES, TIME, columns_ddl

_JSON_FORMAT = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "ignoreNullFields": "true",
}
_WIRE_TYPE = f"struct<{columns_ddl((TIME, *DIMENSIONS), 'string')}, {columns_ddl(MEASURES, 'double')}>"


def encode_events(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize each event as a keyless JSON message, with fields in column order, nulls omitted and time in UTC."""
    return events.select(
        *keep, F.to_json(F.struct(*EVENT_COLUMNS), _JSON_FORMAT).alias("msg_value")
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Add the event columns and a rejection `reason`, which is null for valid messages.

    The reasons are no_value, not_json, no_time and bad_time. An invalid measure becomes null and is not rejected.
    """
    parsed = messages.select("*", parse_message(_WIRE_TYPE))
    document = F.col("document")
    timestamped = parsed.withColumn(TIME, evaluate_once(parse_iso_time(document[TIME])))
    rejection_reason = (
        F.when(F.col("msg_value").isNull(), "no_value")
        .when(document.isNull(), "not_json")
        .when(document[TIME].isNull(), "no_time")
        .when(F.col(TIME).isNull(), "bad_time")
    )
    fields = [f"document.{name}" for name in (*DIMENSIONS, *MEASURES)]
    return timestamped.select(
        *messages.columns, TIME, *fields, rejection_reason.alias("reason")
    )


def timed_events(messages: DataFrame) -> DataFrame:
    """Decode messages and keep only the events with a valid timestamp."""
    return decode_events(messages).filter(F.col(TIME).isNotNull()).drop("reason")
