"""Data quality checks on published events before they are ingested into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.jsontext import digest
from tallyflow.functions.money import cents, total
from tallyflow.functions.utc import utc_day
from tallyflow.operators.events import decode_events, timed_events
from tallyflow.schemas import POSITION
from tallyflow.sources.landing import LandingZone
from tallyflow.sources.scratch import new_scratch_path
from tallyflow.sources.versioned import publish_table


def feed_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the messages that lack a valid timestamp and cannot be ingested, with their reject reason."""
    rejects = decode_events(LandingZone(spark, folder).feed.read(spark)).dropna(
        subset=["reason"]
    )
    return publish_table(
        rejects.select(*POSITION, "reason", "msg_value"),
        output or new_scratch_path(spark, "rejects"),
    )


def feed_replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return an upper bound on the turnover double-counted by replayed batches, per day and transaction type.

    Events have no unique ID, so all but one of the events with an identical payload count as duplicates.
    """
    payload_counts = (
        timed_events(LandingZone(spark, folder).feed.read(spark))
        .groupBy(
            digest("msg_value"),
            utc_day().alias("day"),
            "transaction_type",
            "sales_turnover",
            "purchase_turnover",
        )
        .agg(F.count("*").alias("copies"))
    )
    duplicate_count = F.col("copies") - 1
    return payload_counts.groupBy("day", "transaction_type").agg(
        F.sum("copies").alias("events"),
        F.sum(duplicate_count).alias("repeats"),
        F.max("copies").alias("most_copies"),
        cents(total(duplicate_count * F.col("sales_turnover"))).alias("repeated_sales"),
        cents(total(duplicate_count * F.col("purchase_turnover"))).alias(
            "repeated_purchases"
        ),
    )
