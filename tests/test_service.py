"""Test the long-running streaming service while messages are written to its topics."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyflow.plans.dashboards.exploration import semantic_metrics
from tallyflow.schemas import ITEM, MASTER_TABLES
from tallyflow.sources.landing import LandingZone
from tallyflow.sources.topics import JsonLinesTopic
from tallyflow.streaming.service import Service
from tests.builders import change, entry, messages, make_source_row, write_landing
from tests.comparison import rows_of

EXAMPLE_CONFIG = (Path(__file__).parents[1] / "examples" / "service.toml").read_text(
    encoding="utf-8"
)


@pytest.fixture
def service(spark, tmp_path) -> Service:
    landing = LandingZone(spark, write_landing(tmp_path))
    events = JsonLinesTopic(f"{tmp_path}/events")
    folders = {"state": f"{tmp_path}/state", "store": f"{tmp_path}/turnover_store"}
    return Service(
        landing.ledger, landing.masters(), events, trigger="200 milliseconds", **folders
    )


def test_changes_reach_dashboard_with_labels_as_of_processing_time(
    spark, tmp_path, service
):
    with service.running(spark) as streams:
        for offset, name in enumerate(["Saw", "Hacksaw"]):
            write_landing(
                tmp_path,
                item_changes=messages(
                    [change(make_source_row(ITEM, "I1", name))], ITEM.topic, offset
                ),
            )
            write_landing(
                tmp_path,
                value_entry_changes=messages([change(entry(offset))], first=offset),
            )
            for stream in streams:
                stream.processAllAvailable()
    assert not any(stream.isActive for stream in streams)

    service.run(
        spark,
        until=lambda active_streams: all(
            stream.lastProgress for stream in active_streams
        ),
    )
    chart = semantic_metrics(
        spark, str(tmp_path), ["net_sales"], ["item_name"], grain=None
    )
    assert rows_of(chart) == [("Hacksaw", 100.0), ("Saw", 100.0)]


def test_stream_failure_stops_service(spark, tmp_path, service):
    # Simulate a corrupt Parquet file.
    (tmp_path / "value_entry_changes.parquet" / "damaged.parquet").write_text(
        "this is no Parquet file"
    )
    with pytest.raises(StreamingQueryException):
        service.run(spark)
    assert spark.streams.active == []


def test_example_config_is_complete():
    service = Service.from_toml(EXAMPLE_CONFIG)
    assert (service.ledger.name, service.trigger, service.intake_limit) == (
        "erp.value_entry",
        "1 minute",
        10_000,
    )
    assert [topic.name for topic in service.masters.values()] == [
        table.topic for table in MASTER_TABLES
    ]


@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        ("\nvendor =", "\n# vendor =", "missing settings: topics.vendor"),
        ("\nstate =", "\n# state =", "missing settings: state"),
        ("\ntrigger =", "\ntriger =", "unknown settings: triger"),
        ('"kafka"', '"pigeon"', "unknown topic kind"),
    ],
)
def test_invalid_config_raises_descriptive_error(right, wrong, complaint):
    with pytest.raises(ValueError, match=complaint):
        Service.from_toml(EXAMPLE_CONFIG.replace(right, wrong))
