"""Stream that buffers sales lines to handle late-arriving customer records."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.labels import coalesce_unknown
from tallyflow.operators.enrichment import CUSTOMER_LABELS
from tallyflow.operators.masters import union_by_dimension, extract_master_changes
from tallyflow.operators.ordering import as_of_join
from tallyflow.operators.replica import Replica
from tallyflow.operators.turnover import (
    STANDARD_TYPES,
    DocumentTypes,
    is_transaction_type,
    turnover_lines,
)
from tallyflow.schemas import (
    CUSTOMER,
    LEDGER,
    POSITION,
    POSITION_SCHEMA,
    SALES_TYPES,
    columns_ddl,
)
from tallyflow.sources.batches import AppendOnlyTable, Batch
from tallyflow.sources.scratch import cached, materialize, temporary_steps
from tallyflow.sources.topics import Topic, require_log_order
from tallyflow.sources.versioned import VersionedTable
from tallyflow.streaming.runner import StreamSettings, start_stateless

# A replica orders changes by the position columns, so each line's source partition and offset are renamed.
_LINE_KEY = ["line_partition", "line_offset"]
_LINE_COLUMNS = [*_LINE_KEY, "msg_time", "customer_no", "sales_turnover"]
_LABELS_SCHEMA = columns_ddl(CUSTOMER_LABELS, "string")
_OUTCOME_SCHEMA = (
    f"{columns_ddl(_LINE_KEY, 'bigint')}, msg_time timestamp, customer_no string, sales_turnover double, "
    f"outcome string, released_at timestamp, {_LABELS_SCHEMA}, deleted boolean, {POSITION_SCHEMA}"
)


@dataclass(frozen=True)
class LateCustomerBuffer:
    """Pending and released sales lines stored under `path`. Lines wait up to `longest` for their customer record.

    Expiry is based on message arrival time, never wall-clock time. If a customer record arrived in time but is
    processed after its lines were released, those lines are corrected, so results do not depend on processing order.
    """

    path: str
    longest: timedelta = timedelta(days=7)

    @property
    def customers(self) -> AppendOnlyTable:
        schema = f"customer_no string, msg_time timestamp, {POSITION_SCHEMA}, {_LABELS_SCHEMA}"
        return AppendOnlyTable(f"{self.path}/customers", schema)

    @property
    def waiting(self) -> VersionedTable:
        """Pending lines, each stored as the expired row to emit if no customer record arrives."""
        return VersionedTable(
            f"{self.path}/waiting", _OUTCOME_SCHEMA, layout=f"waits for {self.longest}"
        )

    @property
    def released(self) -> Replica:
        return Replica(
            f"{self.path}/released",
            _OUTCOME_SCHEMA,
            _LINE_KEY[::-1],
            buckets=4099,
            span=2_000_000,
        )

    def add(
        self,
        sales: DataFrame,
        customer_versions: DataFrame,
        watermark: Column,
        batch: Batch,
    ) -> None:
        """Ingest new sales lines and customer versions, and release the lines due at the arrival-time `watermark`."""
        spark = sales.sparkSession
        with temporary_steps(spark), cached(customer_versions):
            self.customers.append(customer_versions, batch)
            min_arrival_time = _arrival_time_literal(customer_versions, F.min)
            to_reprocess = self.released.live(spark).filter(
                F.col("released_at") >= min_arrival_time
            )
            to_reprocess = to_reprocess.join(
                customer_versions.select("customer_no").distinct(),
                "customer_no",
                "left_semi",
            )
            lines = sales.withColumnsRenamed(dict(zip(POSITION, _LINE_KEY))).select(
                *_LINE_COLUMNS
            )
            lines = materialize(
                lines.union(self.waiting.read(spark).select(*_LINE_COLUMNS)).union(
                    to_reprocess.select(*_LINE_COLUMNS)
                )
            )

            history = self.customers.read(spark).join(
                lines.select("customer_no").distinct(), "customer_no", "left_semi"
            )
            outcomes = materialize(
                Replica.stamped(self._judge(lines.distinct(), history), batch)
            )
            is_due = (F.col("outcome") != "expired") | (
                F.col("released_at") < watermark
            )
            self.released.merge(outcomes.filter(is_due), batch)
            self.waiting.overwrite(outcomes.filter(~is_due), batch)

    def release_all(self, spark: SparkSession) -> None:
        """Flush all pending lines as expired once the input has ended."""
        pending = self.waiting.read(spark)
        if not pending.isEmpty():
            self.released.merge(pending)
            self.waiting.overwrite(pending.filter(F.lit(False)))

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per released line."""
        lines = self.released.live(spark).drop("msg_time", *POSITION)
        return lines.withColumnsRenamed(dict(zip(_LINE_KEY, POSITION)))

    def _judge(self, lines: DataFrame, customer_versions: DataFrame) -> DataFrame:
        """Classify lines with an as-of join, backdating a copy of each customer's first version by the maximum wait."""
        wait_micros = self.longest // timedelta(microseconds=1)
        customer_versions = customer_versions.withColumn("arrival", F.col("msg_time"))
        sort_key = F.struct(-F.unix_micros("msg_time"), *POSITION)
        first_version = F.max_by(F.struct(*customer_versions.columns), sort_key)
        first_versions = customer_versions.groupBy("customer_no").agg(
            first_version.alias("first")
        )
        backdated = first_versions.select("first.*").withColumn(
            "msg_time", F.timestamp_micros(F.unix_micros("msg_time") - wait_micros)
        )
        joined = as_of_join(
            lines,
            customer_versions.union(backdated),
            ["customer_no"],
            "msg_time",
            POSITION,
        )

        customer_time = F.col("match.arrival")
        line_time = F.col("msg_time")
        expiry_time = F.timestamp_micros(F.unix_micros(line_time) + wait_micros)
        return joined.select(
            *_LINE_COLUMNS,
            F.when(customer_time <= line_time, "known")
            .when(customer_time > line_time, "waited")
            .otherwise("expired")
            .alias("outcome"),
            F.greatest(line_time, F.coalesce(customer_time, expiry_time)).alias(
                "released_at"
            ),
            *[
                coalesce_unknown(f"match.{name}").alias(name)
                for name in CUSTOMER_LABELS
            ],
            F.lit(False).alias("deleted"),
        )


def start_late_customer_buffer(
    spark: SparkSession,
    ledger: Topic,
    customers: Topic,
    buffer: LateCustomerBuffer,
    settings: StreamSettings,
    types: DocumentTypes = STANDARD_TYPES,
) -> StreamingQuery:
    """Consume both topics and release each sale or sales return once its customer is known or the wait times out."""

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        is_ledger = F.col("dimension") == LEDGER.name
        lines = turnover_lines(
            messages.filter(is_ledger), types, keep=[*POSITION, "msg_time"]
        )
        labels = [F.col(label).alias(name) for name, label in CUSTOMER_LABELS.items()]
        changes = extract_master_changes(messages.filter(~is_ledger), [CUSTOMER])
        customer_versions = changes.select(
            F.col("code").alias("customer_no"), "msg_time", *POSITION, *labels
        )
        buffer.add(
            lines.filter(is_transaction_type(*SALES_TYPES)),
            customer_versions,
            _arrival_time_literal(messages, F.max),
            batch,
        )

    topics = {LEDGER: ledger, CUSTOMER: customers}
    streams = {
        table: settings.follow(spark, require_log_order(topic))
        for table, topic in topics.items()
    }
    return start_stateless(union_by_dimension(streams), settings, process_batch)


def _arrival_time_literal(
    messages: DataFrame, agg_func: Callable[[Column], Column]
) -> Column:
    """Return the min or max arrival time as a literal to allow predicate pushdown, or null if `messages` is empty."""
    return F.timestamp_micros(
        F.lit(messages.agg(agg_func(F.unix_micros("msg_time"))).first()[0]).cast(
            "bigint"
        )
    )
