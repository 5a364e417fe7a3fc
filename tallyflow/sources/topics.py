"""Kafka and file-based topics, all read using `MESSAGE_SCHEMA`."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Hashable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyflow.schemas import MESSAGE_SCHEMA
from tallyflow.sources.batches import (
    BATCH_NUMBER,
    Batch,
    StagedBatch,
    append_batch,
    draft_batches,
    write_and_count,
)
from tallyflow.sources.files import HadoopFileSystem
from tallyflow.sources.scratch import materialize, temporary_steps


class Topic(Protocol):
    """A message log that supports batch reads, streaming reads and publishing."""

    has_positions: ClassVar[bool]

    def create(self, spark: SparkSession) -> None:
        """Ensure the topic exists, so readers can start before the first message is published."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(
        self, spark: SparkSession, messages_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream from the earliest message, limiting each micro-batch to about `messages_per_trigger` messages."""

    def prepare(
        self, messages: DataFrame, batches: Sequence[Batch]
    ) -> AbstractContextManager[Iterator[DataFrame | StagedBatch]]:
        """Stage messages with a `BATCH_NUMBER` column in one job and yield the per-batch inputs for `publish`."""

    def publish(self, messages: DataFrame | StagedBatch, batch: Batch) -> int:
        """Publish messages and return the number written."""

    def mark(self, spark: SparkSession) -> Hashable | None:
        """Return a fingerprint that changes whenever the topic does, or None if it cannot be computed cheaply."""


def require_log_order(topic: Topic) -> Topic:
    """Validate that the topic has the offsets needed to order its changes, and return it."""
    if not topic.has_positions:
        raise ValueError(
            f"{topic} has no positions, so the order of its changes is unknown"
        )
    return topic


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Expired offsets are skipped unless `fail_on_data_loss` is set. Large partitions are split
    across tasks, each reading at most `messages_per_task` messages. Publishing is at-least-once:
    a batch that is retried after a crash is sent again.
    """

    has_positions: ClassVar[bool] = True

    servers: str
    name: str
    fail_on_data_loss: bool = False
    messages_per_task: int = 500_000
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not self.servers or not self.name:
            raise ValueError("a Kafka topic needs bootstrap servers and a name")

    def read_options(self, messages_per_trigger: int | None = None) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "maxRecordsPerPartition": str(self.messages_per_task),
            **(
                {"maxOffsetsPerTrigger": str(messages_per_trigger)}
                if messages_per_trigger
                else {}
            ),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def create(self, spark: SparkSession) -> None:
        """No-op: Kafka topics are created by the brokers or an administrator."""

    def read(self, spark: SparkSession) -> DataFrame:
        return self.to_messages(
            spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(
        self, spark: SparkSession, messages_per_trigger: int | None = None
    ) -> DataFrame:
        options = self.read_options(messages_per_trigger)
        return self.to_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    @contextmanager
    def prepare(
        self, messages: DataFrame, batches: Sequence[Batch]
    ) -> Iterator[Iterator[DataFrame]]:
        with temporary_steps(messages.sparkSession):
            staged_df = materialize(messages)
            yield (
                staged_df.filter(F.col(BATCH_NUMBER) == batch.number)
                for batch in batches
            )

    def publish(self, messages: DataFrame, batch: Batch) -> int:
        key_cols = (
            [F.col("msg_key").alias("key")] if "msg_key" in messages.columns else []
        )
        return write_and_count(
            messages.select(*key_cols, F.col("msg_value").alias("value")),
            lambda records: records.write.format("kafka")
            .options(**self.write_options())
            .save(mode="append"),
        )

    def mark(self, spark: SparkSession) -> None:
        """Return None, since Spark's connector does not expose end offsets without reading the topic."""

    @staticmethod
    def to_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to `MESSAGE_SCHEMA`, decoding the key and value as UTF-8."""
        return records.select(
            "topic",
            F.col("partition").cast("bigint").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("msg_time"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"),
        )


@dataclass(frozen=True)
class _FolderTopic(ABC):
    """A topic backed by a file or directory, with exactly-once publishing per batch.

    A file stream reads whole files, at least one per trigger. `message_bytes`, the typical stored message size,
    converts the message limit to an approximate byte limit. A micro-batch over the limit is split into smaller batches.

    A stream tracks the names of files from the last `remembered_days` days. Once started, it ignores
    late-arriving files with older timestamps.
    """

    path: str
    message_bytes: int = field(kw_only=True)
    remembered_days: int = field(default=366, kw_only=True)

    def __post_init__(self):
        if not self.path:
            raise ValueError("a topic in a folder needs a path")

    def create(self, spark: SparkSession) -> None:
        HadoopFileSystem(spark, self.path).make_folder(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read.option("recursiveFileLookup", True), self.path)

    def stream(
        self, spark: SparkSession, messages_per_trigger: int | None = None
    ) -> DataFrame:
        reader = spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=f"{self.remembered_days}d"
        )
        if messages_per_trigger:
            reader = reader.option(
                "maxBytesPerTrigger", messages_per_trigger * self.message_bytes
            )
        # File streams require a directory or glob pattern, so express a single file as a glob.
        parent_dir, separator, name = self.path.rpartition("/")
        is_file = HadoopFileSystem(spark, self.path).is_file(self.path)
        return self._load(
            reader, f"{parent_dir}{separator}{{{name}}}" if is_file else self.path
        )

    def prepare(
        self, messages: DataFrame, batches: Sequence[Batch]
    ) -> AbstractContextManager[Iterator[StagedBatch]]:
        return draft_batches(messages, self.path, batches, self._save)

    def publish(self, messages: DataFrame | StagedBatch, batch: Batch) -> int:
        return append_batch(messages, self.path, batch, self._save)

    def mark(self, spark: SparkSession) -> Hashable:
        """Return a fingerprint of the visible file paths. Files are immutable, so paths suffice to detect changes."""
        return HadoopFileSystem(spark, self.path).fingerprint(self.path)

    @abstractmethod
    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        """Load the files under `path` as messages."""

    @abstractmethod
    def _save(self, messages: DataFrame, path: str, *partition_cols: str) -> None:
        """Write messages to a new directory, partitioned by the additional columns in `partition_cols`."""


@dataclass(frozen=True)
class ParquetTopic(_FolderTopic):
    """Messages archived with their partitions and offsets. `name` selects one topic from a multi-topic archive."""

    has_positions: ClassVar[bool] = True

    name: str | None = None
    message_bytes: int = field(default=50, kw_only=True)

    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        messages = reader.schema(MESSAGE_SCHEMA).parquet(path)
        return messages.filter(F.col("topic") == self.name) if self.name else messages

    def _save(self, messages: DataFrame, path: str, *partition_cols: str) -> None:
        schema = StructType(
            [
                *StructType.fromDDL(MESSAGE_SCHEMA),
                *[messages.schema[name] for name in partition_cols],
            ]
        )
        messages.to(schema).write.partitionBy(*partition_cols).parquet(path)


@dataclass(frozen=True)
class JsonLinesTopic(_FolderTopic):
    """Messages stored as JSON Lines, without keys, partitions, offsets or arrival timestamps.

    LZ4 compresses the files about 8x with no runtime penalty. Use gzip or none for
    readers other than Spark and Hadoop.
    """

    has_positions: ClassVar[bool] = False

    compression: str = "lz4"
    message_bytes: int = field(default=80, kw_only=True)

    def _load(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        return (
            reader.text(path).toDF("msg_value").to(StructType.fromDDL(MESSAGE_SCHEMA))
        )

    def _save(self, messages: DataFrame, path: str, *partition_cols: str) -> None:
        writer = messages.select("msg_value", *partition_cols).write.partitionBy(
            *partition_cols
        )
        # Compressed files are not splittable, so keep them small.
        writer.option("maxRecordsPerFile", 100_000).text(path, self.compression)
