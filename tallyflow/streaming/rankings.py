"""Streaming ranking of each day's top customers by net sales."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.money import cents, total
from tallyflow.functions.utc import utc_day
from tallyflow.operators.events import timed_events
from tallyflow.operators.ordering import top_n_per_group
from tallyflow.operators.turnover import is_transaction_type
from tallyflow.schemas import POSITION, SALES_TYPES
from tallyflow.sources.batches import Batch
from tallyflow.sources.scratch import cached
from tallyflow.sources.topics import Topic
from tallyflow.sources.versioned import VersionedTable
from tallyflow.streaming.runner import StreamSettings, start_stateless

_CUSTOMER_TOTALS_SCHEMA = "customer_no string, net_sales double, events bigint"


@dataclass(frozen=True)
class CustomerRanking:
    """The top N customers per day by net sales, where N is `places`.

    Totals for all customers are stored alongside the ranking, because a sales return can drop one
    customer from the top N and promote another.
    """

    path: str
    places: int = 10

    @property
    def totals(self) -> VersionedTable:
        return VersionedTable(
            f"{self.path}/totals", f"day date, {_CUSTOMER_TOTALS_SCHEMA}", "day"
        )

    @property
    def ranking(self) -> VersionedTable:
        return VersionedTable(
            f"{self.path}/ranking", f"day date, place int, {_CUSTOMER_TOTALS_SCHEMA}"
        )

    def add(self, sales: DataFrame, batch: Batch) -> None:
        """Add sales to the daily customer totals, then recompute the ranking for the affected days."""
        spark = sales.sparkSession
        with cached(_aggregate_by_customer_day(sales)) as batch_totals:
            days = self.totals.partitions_of(batch_totals)
            totals = self.totals.version(spark)
            totals.replace(
                days,
                _aggregate_by_customer_day(batch_totals.unionByName(totals.read(days))),
                batch,
            )

        rounded = (
            self.totals.version(spark)
            .read(days)
            .withColumn("net_sales", cents(F.col("net_sales")))
        )
        top_customers = top_n_per_group(
            rounded,
            ["day"],
            [F.col("net_sales").desc(), F.col("customer_no")],
            self.places,
        )
        ranking = self.ranking.version(spark)
        unchanged = ranking.read().filter(~self.totals.in_partitions(days))
        ranking.replace(
            ranking.partitions,
            unchanged.unionByName(top_customers).hint("rebalance"),
            batch,
        )


def _aggregate_by_customer_day(sales: DataFrame) -> DataFrame:
    return sales.groupBy("day", "customer_no").agg(
        total("net_sales").alias("net_sales"), F.sum("events").alias("events")
    )


def start_customer_ranking(
    spark: SparkSession,
    event_topic: Topic,
    ranking: CustomerRanking,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a stream that refreshes the ranking as sales, returns and late events arrive."""

    def update_ranking(messages: DataFrame, batch: Batch) -> None:
        events = timed_events(messages).filter(
            is_transaction_type(*SALES_TYPES) & F.col("customer_no").isNotNull()
        )
        measures = F.col("sales_turnover").alias("net_sales"), F.lit(1).alias("events")
        ranking.add(
            events.select(utc_day().alias("day"), "customer_no", *measures), batch
        )

    return start_stateless(
        settings.follow(spark, event_topic).select(*POSITION, "msg_value"),
        settings,
        update_ranking,
    )
