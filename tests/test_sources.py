"""Tests for topic and CSV I/O. The broker hostname is a placeholder; no test connects to Kafka."""

import pytest
from pyspark.sql import DataFrameWriter

from tallyflow.functions.utc import to_datetime
from tallyflow.plans.analytics.budgets import budget_csv_upload
from tallyflow.session import scoped_settings
from tallyflow.sources.batches import BATCH_NUMBER, Batch
from tallyflow.sources.csvfiles import read_csv, read_lines, write_csv
from tallyflow.sources.topics import JsonLinesTopic, KafkaTopic, ParquetTopic
from tallyflow.sources.versioned import VersionedTable
from tallyflow.streaming.runner import StreamSettings, start_stateless
from tests.builders import make_df, messages, utc
from tests.comparison import rows_of

KAFKA_TOPIC = KafkaTopic("broker.example:9092", "erp.item")


def test_kafka_read_options_start_at_earliest_limit_batches_and_tolerate_data_loss():
    assert KAFKA_TOPIC.read_options(10_000) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "erp.item",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "500000",
        "maxOffsetsPerTrigger": "10000",
    }
    with pytest.raises(ValueError, match="a name"):
        KafkaTopic("broker.example:9092", "")


def test_converts_kafka_records_to_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = make_df(
        spark,
        [("clé".encode(), None, "erp.item", 3, 7, to_datetime("2024-08-01"))],
        schema,
    )
    assert rows_of(KafkaTopic.to_messages(records_df)) == [
        ("erp.item", 3, 7, utc("2024-08-01"), "clé", None)
    ]


def test_publishes_events_to_kafka_without_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer, mode: writer.json(str(tmp_path), mode)
    )
    assert (
        KAFKA_TOPIC.publish(
            make_df(spark, [("{}",)], "msg_value string"), Batch("stream", 0)
        )
        == 1
    )
    assert (
        "".join(path.read_text() for path in tmp_path.glob("*.json"))
        == '{"value":"{}"}\n'
    )


def test_publishes_prepared_batches_to_kafka_separately(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer, mode: writer.json(str(tmp_path), mode)
    )
    df = make_df(
        spark,
        [("a", 0), ("b", 0), ("c", 1)],
        f"msg_value string, {BATCH_NUMBER} bigint",
    )
    batches = [Batch("stream", 0, 2), Batch("stream", 1, 1)]
    with KAFKA_TOPIC.prepare(df, batches) as prepared_batches:
        assert list(map(KAFKA_TOPIC.publish, prepared_batches, batches)) == [2, 1]
    assert rows_of(spark.read.json(str(tmp_path))) == [("a",), ("b",), ("c",)]


@pytest.mark.parametrize("kind", [ParquetTopic, JsonLinesTopic])
def test_file_topic_publishes_idempotently_and_streams_within_rate_limit(
    spark, tmp_path, kind
):
    topic = kind(str(tmp_path / "topic"), message_bytes=2)
    markers = []
    batches = []
    for batch_id in (0, 0, 1, 2):
        topic.publish(
            make_df(spark, messages([str(batch_id)] * 2)).coalesce(1),
            Batch("writer", batch_id),
        )
        markers.append(topic.mark(spark))
    assert markers[0] == markers[1] and len(set(markers)) == 3

    settings = StreamSettings(
        str(tmp_path / "checkpoint"), trigger=None, intake_limit=2
    )
    stream_df = topic.stream(spark, settings.intake_limit).select("msg_value")
    start_stateless(
        stream_df, settings, lambda batch_df, _: batches.append(rows_of(batch_df))
    ).awaitTermination()
    assert sorted(batches) == [[(text,)] * 2 for text in "012"]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    labels = [
        None,
        "",
        " ",
        "007",
        '"',
        '""',
        "a,b",
        "back\\",
        '\\"',
        "a\nb",
        "a\r\nb\r",
        "#x",
        "null",
        "\U0001f527",
    ]
    df = make_df(
        spark,
        [(label, 0.1 + 0.2 if label else None) for label in labels],
        "label string, amount double",
    )
    write_csv(df, str(tmp_path / "export"))
    assert rows_of(read_csv(spark, str(tmp_path / "export"), df.schema)) == rows_of(df)


def test_read_lines_preserves_line_numbers_across_file_splits(spark, tmp_path):
    files = {"a.csv": [f"line {n}" * (n % 3) for n in range(400)], "b.csv": ["only"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join([*lines, ""]))
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        numbered_lines = rows_of(read_lines(spark, str(tmp_path)))
    assert numbered_lines == [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, start=1)
    ]


def test_budget_upload_splits_accepted_and_rejected_lines(spark, empty, tmp_path):
    upload_path = tmp_path / "march.csv"
    output_dir = tmp_path / "output"
    upload_path.write_text(
        "period,customer_no,amount,note\n2024-03-01,007,5,\n1/3/24,007,5,\n",
        encoding="utf-8-sig",
    )
    validated_df = budget_csv_upload(
        spark, empty, str(output_dir), uploads=str(upload_path)
    )
    assert rows_of(validated_df.select("line_no", "status", "customer_no")) == [
        (2, "ok", "007"),
        (3, "bad_period", None),
    ]
    rejected_df = VersionedTable.find(spark, f"{output_dir}/rejected").read(spark)
    assert rows_of(rejected_df) == [("march.csv", 3, "bad_period", "1/3/24,007,5,")]
