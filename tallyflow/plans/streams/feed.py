"""Streaming aggregations over the published events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.sources.landing import LandingZone
from tallyflow.sources.scratch import new_scratch_path
from tallyflow.streaming.bursts import DocumentSessions, start_document_sessions
from tallyflow.streaming.rankings import CustomerRanking, start_customer_ranking
from tallyflow.streaming.runner import CATCH_UP_LIMIT, StreamSettings


def live_top_customers_stream(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    top_n: int = 10,
    intake_limit: int = CATCH_UP_LIMIT,
    trigger: str | None = None,
) -> DataFrame:
    """Rank each day's top customers by net sales, updating the ranking as returns and late events arrive."""
    output = output or new_scratch_path(spark, "ranking")
    ranking = CustomerRanking(output, top_n)
    settings = StreamSettings(f"{output}/checkpoint", trigger, intake_limit)
    start_customer_ranking(
        spark, LandingZone(spark, folder).feed, ranking, settings
    ).awaitTermination()
    return ranking.ranking.read(spark)


def document_bursts_stream(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    gap_minutes: int = 30,
    intake_limit: int = CATCH_UP_LIMIT,
    trigger: str | None = None,
) -> DataFrame:
    """Aggregate each document's lines by session window, separating later corrections from the original posting."""
    output = f"{output or new_scratch_path(spark, 'bursts')}/{gap_minutes}-minutes"
    sessions = DocumentSessions(output, gap_minutes * 60)
    settings = StreamSettings(f"{output}/checkpoint", trigger, intake_limit)
    start_document_sessions(
        spark, LandingZone(spark, folder).feed, sessions, settings
    ).awaitTermination()
    return sessions.read(spark)
