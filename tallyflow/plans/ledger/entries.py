"""Jobs that convert ledger messages into typed rows, turnover lines, events and a replica."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.utc import TimestampLike, TimeRange
from tallyflow.operators.changes import decode, get_keyed_changes, filter_new_messages
from tallyflow.operators.enrichment import MasterSnapshot, enrich
from tallyflow.operators.events import encode_events
from tallyflow.operators.evolution import EvolvingTable
from tallyflow.operators.joins import DerivedRows
from tallyflow.operators.masters import read_current_masters
from tallyflow.operators.quality import with_ledger_reject_reason
from tallyflow.operators.replica import ledger_replica
from tallyflow.operators.turnover import STANDARD_TYPES, DocumentTypes, turnover_lines
from tallyflow.schemas import LEDGER, POSITION, TRACED_EVENT_SCHEMA
from tallyflow.sources.batches import AppendOnlyTable, Batch
from tallyflow.sources.landing import LandingZone
from tallyflow.sources.scratch import new_scratch_path, temporary_steps
from tallyflow.sources.versioned import publish_table

ADDED_FIELDS = {
    "cost_posted": "Cost Posted",
    "return_reason": "Return Reason Code",
    "description": "Description",
}

_log = logging.getLogger(__name__)


def ledger_change_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each ledger message into a typed row. Malformed or mistyped values become null."""
    changes = decode(LandingZone(spark, folder).ledger.read(spark), LEDGER.fields)
    return changes.select(
        *POSITION, "op", "image_side", *[field.name for field in LEDGER.fields]
    )


def ledger_turnover_lines(
    spark: SparkSession, folder: str, types: DocumentTypes = STANDARD_TYPES
) -> DataFrame:
    """Classify each ledger message as a sale, purchase, return or other line and compute its signed turnover."""
    return turnover_lines(LandingZone(spark, folder).ledger.read(spark), types)


def turnover_event_json(
    spark: SparkSession,
    folder: str,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    types: DocumentTypes = STANDARD_TYPES,
) -> DataFrame:
    """Build the JSON events for ledger messages that arrived in a time range, for replay to a consumer."""
    landing = LandingZone(spark, folder)
    messages = landing.ledger.read(spark).filter(
        TimeRange(start, end).holds("msg_time")
    )
    masters = MasterSnapshot.take(read_current_masters(spark, landing.masters()))
    return encode_events(
        enrich(DerivedRows(messages, partial(turnover_lines, types=types)), masters),
        keep=POSITION,
    )


def turnover_event_table(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cuts: Sequence[TimestampLike] = ("2024-11-01",),
    types: DocumentTypes = STANDARD_TYPES,
) -> DataFrame:
    """Load enriched events into a typed table, with lineage from each event to its ledger message.

    Messages are split into batches by arrival time at `cuts`, and each batch logs its row count.
    Messages loaded by an earlier run are skipped, so the job can be rerun after a failure
    or as an incremental load.
    """
    landing = LandingZone(spark, folder)
    run_id = uuid.uuid4().hex
    table = AppendOnlyTable(
        output or new_scratch_path(spark, "events"), TRACED_EVENT_SCHEMA
    )
    messages = filter_new_messages(landing.ledger.read(spark), table.read(spark))
    with temporary_steps(spark):
        masters = MasterSnapshot.take(read_current_masters(spark, landing.masters()))
        for batch_no, arrival_range in enumerate(TimeRange.split_at(*cuts)):
            lines = DerivedRows(
                messages.filter(arrival_range.holds("msg_time")),
                partial(turnover_lines, types=types),
            )
            rows_written = table.append(enrich(lines, masters), Batch(run_id, batch_no))
            _log.info(
                "load %d wrote %d events to %s", batch_no, rows_written, table.path
            )
    return table.read(spark)


def ledger_message_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate ledger messages and return the quarantined ones with their reject reason.

    Each run overwrites the `accepted` and `quarantine` tables under `output`.
    """
    output = output or new_scratch_path(spark, "validation")
    messages = with_ledger_reject_reason(LandingZone(spark, folder).ledger.read(spark))
    is_valid = F.col("reason").isNull()
    publish_table(messages.filter(is_valid).drop("reason"), f"{output}/accepted")
    return publish_table(messages.filter(~is_valid), f"{output}/quarantine").select(
        *POSITION, "reason", "msg_value"
    )


def ledger_schema_evolution(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cuts: Sequence[TimestampLike] = ("2024-10-01",),
    selected_fields: Mapping[str, str] = ADDED_FIELDS,
) -> DataFrame:
    """Load ledger changes into a typed table, adding a string column for each new source field.

    Loads are split by arrival time at `cuts`. `selected_fields` maps output columns to the added fields to return.
    """
    table = EvolvingTable(output or new_scratch_path(spark, "evolving"), LEDGER.fields)
    messages = LandingZone(spark, folder).ledger.read(spark)
    for load_no, arrival_range in enumerate(TimeRange.split_at(*cuts), start=1):
        table.load(messages.filter(arrival_range.holds("msg_time")), load_no)
    added_cols = {
        field: F.col(column) for field, column in table.added_fields(spark).items()
    }
    selected_cols = [
        added_cols.get(field, F.lit(None).cast("string")).alias(name)
        for name, field in selected_fields.items()
    ]
    declared_cols = ("entry_no", "posting_date", "sales_amount")
    return table.read(spark).select(
        *POSITION, "load_no", *declared_cols, *selected_cols, "added_columns"
    )


def ledger_replica_merge(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cuts: Sequence[TimestampLike] = ("2024-09-01", "2024-11-01"),
) -> DataFrame:
    """Merge ledger changes into a replica table, in batches split at `cuts`, and return its non-deleted entries."""
    replica = ledger_replica(output or new_scratch_path(spark, "ledger"))
    messages = LandingZone(spark, folder).ledger.read(spark)
    for arrival_range in TimeRange.split_at(*cuts):
        replica.merge(
            get_keyed_changes(
                messages.filter(arrival_range.holds("msg_time")), LEDGER.fields
            )
        )
    return replica.live(spark)
