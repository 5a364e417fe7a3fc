"""Long-running service that runs the enrichment stream and the downstream ingest into the rollup store."""

from __future__ import annotations

import tomllib
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.replica import master_replica
from tallyflow.operators.store import RollupStore
from tallyflow.operators.turnover import STANDARD_TYPES, DocumentTypes
from tallyflow.schemas import CAPTURED_TABLES, LEDGER, MASTER_TABLES, SourceTable
from tallyflow.sources.topics import (
    JsonLinesTopic,
    KafkaTopic,
    ParquetTopic,
    Topic,
    require_log_order,
)
from tallyflow.streaming.enrichment import (
    ReplicatedMasters,
    json_sink,
    start_enrichment,
)
from tallyflow.streaming.ingest import reject_table, start_ingest
from tallyflow.streaming.runner import StreamSettings

_TOPIC_KINDS = {"kafka": KafkaTopic, "parquet": ParquetTopic, "json": JsonLinesTopic}
_EVENTS = "events"


@dataclass(frozen=True)
class Service:
    """Streaming service configured with topics and storage paths. Without a `store` it only publishes events.

    `state` is a shared directory for checkpoints, the master data replica and rejected events.
    """

    ledger: Topic
    masters: Mapping[SourceTable, Topic]
    events: Topic
    state: str
    store: str | None = None
    store_grain: str | None = None
    trigger: str = StreamSettings.trigger
    intake_limit: int = StreamSettings.intake_limit
    document_types: DocumentTypes = STANDARD_TYPES
    master_buckets: int = 8
    sort_backlog: bool = False

    def __post_init__(self):
        if not self.state or not self.trigger:
            raise ValueError("the service needs a state folder and a trigger")
        for topic in self.masters.values():
            require_log_order(topic)

    @classmethod
    def from_toml(cls, text: str) -> Service:
        """Read the settings from TOML, as in `examples/service.toml`. A missing or unknown one is an error."""
        settings = tomllib.loads(text)
        topic_configs = settings.pop("topics", {})
        required_topics = [*[table.name for table in CAPTURED_TABLES], _EVENTS]
        missing = [
            f"topics.{name}" for name in required_topics if name not in topic_configs
        ]
        if missing := missing + ([] if "state" in settings else ["state"]):
            raise ValueError(f"missing settings: {', '.join(missing)}")
        if unknown := sorted(
            set(settings).difference(field.name for field in fields(cls))
        ):
            raise ValueError(f"unknown settings: {', '.join(unknown)}")
        topics = {
            name: _create_topic(**topic_configs[name]) for name in required_topics
        }
        return cls(
            ledger=topics[LEDGER.name],
            masters={table: topics[table.name] for table in MASTER_TABLES},
            events=topics[_EVENTS],
            document_types=DocumentTypes(**settings.pop("document_types", {})),
            **settings,
        )

    @contextmanager
    def running(self, spark: SparkSession) -> Iterator[list[StreamingQuery]]:
        """Start the streaming queries from their checkpoints and stop them when the context exits."""
        replica = master_replica(f"{self.state}/masters", self.master_buckets)
        masters = ReplicatedMasters(
            self.masters, replica, f"{self.state}/checkpoints/masters"
        )
        self.events.create(spark)
        with ExitStack() as stack:
            enrichment_query = start_enrichment(
                spark,
                self.ledger,
                masters,
                json_sink(self.events),
                self._settings("enrichment"),
                self.document_types,
            )
            stack.callback(enrichment_query.stop)
            queries = [enrichment_query]
            if self.store:
                rejects = reject_table(f"{self.state}/rejects")
                store = RollupStore(self.store, self.store_grain)
                ingest_query = start_ingest(
                    spark, self.events, store, rejects, self._settings("ingest")
                )
                stack.callback(ingest_query.stop)
                queries.append(ingest_query)
            yield queries

    def run(
        self,
        spark: SparkSession,
        until: Callable[[list[StreamingQuery]], bool] = lambda _: False,
    ) -> None:
        """Run indefinitely, or until the `until` predicate is true. If a query fails, stop the others and raise."""
        with self.running(spark) as queries:
            while not any(query.awaitTermination(0.1) for query in queries):
                if until(queries):
                    break

    def _settings(self, stream: str) -> StreamSettings:
        return StreamSettings(
            f"{self.state}/checkpoints/{stream}",
            self.trigger,
            self.intake_limit,
            self.sort_backlog,
        )


def _create_topic(kind: str = "", **settings) -> Topic:
    if kind not in _TOPIC_KINDS:
        raise ValueError(
            f"unknown topic kind {kind!r}; choose from {', '.join(_TOPIC_KINDS)}"
        )
    return _TOPIC_KINDS[kind](**settings)
