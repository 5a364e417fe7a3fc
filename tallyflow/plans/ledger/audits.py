"""Audits of the CDC topics: field changes, double counting, lost messages and late-arriving data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.money import cents, total
from tallyflow.functions.utc import period_start, utc_day
from tallyflow.operators.changes import (
    CREATE,
    decode,
    has_image,
    is_delete,
    latest_per_key,
    may_have_op,
)
from tallyflow.operators.charts import share_of
from tallyflow.operators.quality import (
    find_chain_breaks,
    extract_field_changes,
    profile_image_fields,
    find_offset_gaps,
)
from tallyflow.operators.restatement import compute_restatements
from tallyflow.operators.turnover import (
    STANDARD_TYPES,
    DocumentTypes,
    classify_entries,
    line_turnover,
)
from tallyflow.schemas import LEDGER, POSITION
from tallyflow.sources.landing import CHANGE_ARCHIVES, FEED_ARCHIVE, LandingZone
from tallyflow.sources.scratch import materialize

FEED_TOPIC = "turnover"


def double_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much published turnover overstates the ledger, per posting month and transaction type.

    Every message is published, so updates, deletes and redelivered messages are double counted. The
    current ledger state is only the latest message for each entry, unless that message is a delete.
    """
    changes = decode(
        LandingZone(spark, folder).ledger.read(spark), LEDGER.fields
    ).filter(has_image())
    events = materialize(
        classify_entries(changes, keep=["entry_no", "op", *POSITION]).select(
            "entry_no",
            *POSITION,
            is_delete().alias("deleted"),
            period_start("month").alias("month"),
            "transaction_type",
            line_turnover().alias("turnover"),
        )
    )
    current_entries = latest_per_key(
        events.dropna(subset=["entry_no"]), ["entry_no"]
    ).filter(~F.col("deleted"))
    combined = events.withColumnRenamed("turnover", "published").unionByName(
        current_entries.withColumnRenamed("turnover", "standing"),
        allowMissingColumns=True,
    )
    return (
        combined.dropna(subset=["month"])
        .groupBy("month", "transaction_type")
        .agg(
            F.count("published").alias("published_events"),
            F.count("standing").alias("standing_entries"),
            cents(total("published")).alias("published_turnover"),
            cents(total("standing")).alias("standing_turnover"),
        )
        .withColumn(
            "overstatement",
            cents(F.col("published_turnover") - F.col("standing_turnover")),
        )
    )


def ledger_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return an audit trail of updated ledger fields with their old and new values."""
    return extract_field_changes(LandingZone(spark, folder).ledger.read(spark), LEDGER)


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types in each topic to reveal drift that fixed schemas would hide."""
    return profile_image_fields(_read_all_changes(LandingZone(spark, folder)))


def change_chain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find ledger changes whose before image does not match the entry's previous after image.

    Each mismatch indicates a lost or out-of-order change, which makes net turnover inaccurate.
    """
    return find_chain_breaks(LandingZone(spark, folder).ledger.read(spark), LEDGER)


def topic_partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Report partition skew for each CDC topic, including the hottest key in each partition."""
    key = F.col("msg_key")
    message_count = F.col("messages")
    return (
        _read_all_changes(LandingZone(spark, folder))
        .groupBy("topic", "msg_partition", "msg_key")
        .agg(F.count("*").alias("messages"))
        .groupBy("topic", "msg_partition")
        .agg(
            F.sum(message_count).alias("messages"),
            F.count(key).alias("record_keys"),
            F.min_by(key, F.when(key.isNotNull(), F.struct(-message_count, key))).alias(
                "busiest_key"
            ),
            F.max(F.when(key.isNotNull(), message_count)).alias("busiest_key_messages"),
        )
        .withColumn("topic_share", share_of("messages", "topic"))
    )


def offset_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find offset gaps in every topic. These indicate lost messages that consumers skip silently."""
    landing = LandingZone(spark, folder)
    archives = {name: landing.archive(name).read(spark) for name in CHANGE_ARCHIVES}
    archives[FEED_ARCHIVE] = landing.feed.read(spark).withColumn(
        "topic", F.lit(FEED_TOPIC)
    )
    tagged = [
        messages.withColumn("source_table", F.lit(name))
        for name, messages in archives.items()
    ]
    return find_offset_gaps(
        reduce(DataFrame.unionByName, tagged),
        ["source_table", "topic", "msg_partition"],
    )


def late_posting_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the delay in days between posting and arrival of new entries, per arrival month and location.

    Entries are pre-aggregated by posting day and delay. Percentiles come from the cumulative counts,
    so they are exact without loading all of a location's entries into one task.
    """
    messages = LandingZone(spark, folder).ledger.read(spark).filter(may_have_op(CREATE))
    changes = decode(messages, LEDGER.pick("posting_date", "location_code"))
    inserts = changes.filter(
        (F.col("op") == CREATE) & F.col("posting_date").isNotNull()
    )
    delay_counts = inserts.groupBy(
        period_start("month", "msg_time").alias("arrival_month"),
        "location_code",
        utc_day("posting_date").alias("posting_day"),
        F.datediff(utc_day("msg_time"), utc_day("posting_date")).alias("delay"),
    ).count()
    window = Window.partitionBy("arrival_month", "location_code")
    cumulative_counts = delay_counts.withColumns(
        {
            "up_to_here": F.sum("count").over(window.orderBy("delay")),
            "in_group": F.sum("count").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("up_to_here") * 100 >= F.col("in_group") * percent, F.col("delay")
            )
        )

    is_late = F.col("delay") > 0
    return cumulative_counts.groupBy("arrival_month", "location_code").agg(
        F.sum("count").alias("entries"),
        F.sum(F.when(is_late, F.col("count")).otherwise(0)).alias("late_entries"),
        F.count_distinct(F.when(is_late, F.col("posting_day"))).alias("days_reopened"),
        percentile(50).alias("median_delay"),
        percentile(95).alias("p95_delay"),
        F.max("delay").alias("max_delay"),
    )


def _read_all_changes(landing: LandingZone) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [landing.archive(name).read(landing.spark) for name in CHANGE_ARCHIVES],
    )


def month_close_restatement(
    spark: SparkSession,
    folder: str,
    closing_day: int = 6,
    types: DocumentTypes = STANDARD_TYPES,
) -> DataFrame:
    """Compute each month's post-close turnover restatements from added, corrected, deleted and moved entries."""
    return compute_restatements(
        LandingZone(spark, folder).ledger.read(spark), closing_day, types
    )
