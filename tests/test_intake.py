"""Test that the intake limit holds for any delivery pattern and that batch cost does not grow with history."""

import inspect
import random
import re
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tallyflow.operators.changes import filter_new_messages
from tallyflow.operators.enrichment import MasterSnapshot, enrich
from tallyflow.operators.events import decode_events
from tallyflow.operators.joins import DerivedRows
from tallyflow.operators.masters import MASTER_KEY, MASTER_SCHEMA, read_current_masters
from tallyflow.operators.replica import Replica, master_replica
from tallyflow.operators.turnover import turnover_lines
from tallyflow.plans.catalog import jobs
from tallyflow.plans.expected import load_expected_sql
from tallyflow.schemas import ITEM, POSITION, VENDOR
from tallyflow.session import scoped_settings
from tallyflow.sources.files import HadoopFileSystem
from tallyflow.sources.landing import LandingZone
from tallyflow.sources.topics import JsonLinesTopic, ParquetTopic
from tallyflow.sources.versioned import VersionedTable
from tallyflow.streaming import enrichment
from tallyflow.streaming.enrichment import (
    FullRefreshMasters,
    ReplicatedMasters,
    json_sink,
    start_enrichment,
)
from tallyflow.streaming.runner import StreamSettings
from tallyflow.streaming.service import Service
from tests.builders import (
    change,
    entry,
    make_df,
    messages,
    make_source_row,
    write_landing,
)
from tests.comparison import (
    assert_matches_sql,
    count_input_messages,
    explain_plan,
    rows_of,
    started_streams,
    written_plans,
)
from tests.conftest import LARGE_DATA_SETTINGS

JOBS = jobs()


def test_streaming_jobs_accept_intake_limit_and_trigger():
    stream_jobs = [job for job in JOBS.values() if ".streams." in job.__module__]
    assert stream_jobs and all(
        {"intake_limit", "trigger"} <= set(inspect.signature(job).parameters)
        for job in stream_jobs
    )


def test_large_file_is_published_in_batches_without_duplicates_after_crash(
    spark, tmp_path, monkeypatch
):
    log = messages(
        change(entry(number, document_no=str(number))) for number in range(11_442)
    )
    folder = write_landing(tmp_path / "landing", value_entry_changes=log)
    output = str(tmp_path / "output")
    publish, batch_sizes = JsonLinesTopic.publish, []

    def flaky_publish(topic, events, batch):
        batch_sizes.append(publish(topic, events, batch))
        if len(batch_sizes) == 5:
            raise RuntimeError("a crash that is made up for the test")
        return batch_sizes[-1]

    monkeypatch.setattr(JsonLinesTopic, "publish", flaky_publish)
    with pytest.raises(StreamingQueryException):
        JOBS["turnover_event_stream"](spark, folder, output, intake_limit=1_000)
    events = JOBS["turnover_event_stream"](spark, folder, output, intake_limit=7_000)
    assert batch_sizes == [*[1_000] * 5, 0, *[1_000] * 6, 442]
    assert sorted(
        int(number) for (number,) in rows_of(events.select("document_no"))
    ) == list(range(11_442))


def test_backlog_in_unordered_files_is_processed_in_log_order(spark, tmp_path):
    payloads = [change(entry()), None, "cut {"] * 4
    log = [
        *messages(payloads),
        *messages(payloads, first=10**12),
        *messages(payloads, partition=1),
    ]
    random.Random(1).shuffle(log)
    for file_index in range(3):
        folder = write_landing(tmp_path, value_entry_changes=log[file_index::3])
    events = JOBS["turnover_catch_up_stream"](spark, folder, intake_limit=10)
    batches = [
        row[2:] for row in rows_of(events.select(*POSITION, "batch_no", "batch_events"))
    ]
    assert batches == sorted(batches) and Counter(batches) == {
        (1, 10): 10,
        (2, 10): 10,
        (3, 10): 10,
        (4, 6): 6,
    }
    assert_matches_sql(
        events.drop("batch_no", "batch_events"),
        folder,
        load_expected_sql("turnover_event_table"),
    )


def backlog(folder, num_messages: int, files: int = 1) -> str:
    log = messages(
        change(entry(number, document_no=f"{number:03}"))
        for number in range(num_messages)
    )
    for file_index in range(files):
        write_landing(folder, value_entry_changes=log[file_index::files])
    return write_landing(
        folder,
        item_changes=messages([change(make_source_row(ITEM, "I1", "Saw"))], ITEM.topic),
    )


def count_event_writes(plans: dict) -> int:
    return sum(bool(re.search("to_json|StructsToJson", plan)) for plan in plans[""])


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["small masters", "large masters"]
)
def test_service_batches_share_one_write_and_one_master_upsert(
    spark, tmp_path, monkeypatch, settings
):
    folder = backlog(tmp_path / "landing", 43)
    upsert = enrichment.start_master_upserts
    upsert_calls = []
    monkeypatch.setattr(
        enrichment,
        "start_master_upserts",
        lambda *args: upsert_calls.append(args) or upsert(*args),
    )
    with scoped_settings(spark, settings), written_plans() as plans:
        events = JOBS["live_enrichment_service"](
            spark, folder, str(tmp_path), intake_limit=10
        )
    assert (count_event_writes(plans), len(upsert_calls)) == (1, 1)
    assert [
        spark.read.text(str(path)).count() for path in sorted(tmp_path.glob("events/*"))
    ] == [10, 10, 10, 10, 3]
    assert_matches_sql(events, folder, load_expected_sql("live_enrichment_service"))


def test_catch_up_uses_single_write_and_respects_intake_limit(
    spark, tmp_path, as_if_large
):
    with scoped_settings(
        spark, {"spark.sql.files.maxRecordsPerFile": "3"}
    ), written_plans() as plans:
        events = JOBS["turnover_catch_up_stream"](
            spark, backlog(tmp_path, 43), intake_limit=10
        )
    assert count_event_writes(plans) == 1
    expected = [
        (offset, offset // 10 + 1, 10 if offset < 40 else 3) for offset in range(43)
    ]
    assert rows_of(events.select("msg_offset", "batch_no", "batch_events")) == expected


def test_catch_up_reads_backlog_once_and_numbers_batches_without_scanning_them(
    spark, tmp_path
):
    folder = backlog(tmp_path / "landing", 43)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with started_streams() as streams, written_plans() as plans:
        JOBS["turnover_catch_up_stream"](spark, folder, str(tmp_path), intake_limit=10)
    assert [count_input_messages(stream) for stream in streams] == [43]
    assert not any(re.search("ReadSchema: .*batch_id", plan) for plan in plans[""])
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_batch_numbers_are_contiguous_across_runs_with_empty_duplicate_and_malformed_input(
    spark, tmp_path
):
    def run_catch_up(log: list[dict]):
        folder = write_landing(tmp_path / "landing", value_entry_changes=log)
        events = JOBS["turnover_catch_up_stream"](
            spark, folder, str(tmp_path), intake_limit=4
        )
        return rows_of(
            events.select("batch_no", "batch_events", "msg_offset", "item_no")
        )

    assert run_catch_up([]) == []
    # Simulate a truncated message and a staging directory left behind by a crash.
    (tmp_path / "events" / "_draft-7").mkdir(parents=True)
    initial_rows = [(1, 4, 0, "I1")] * 2 + [(1, 4, 1, None)] * 2 + [(2, 2, 2, None)] * 2
    assert run_catch_up(messages([change(entry()), None, "cut {"]) * 2) == initial_rows
    assert run_catch_up(messages([change(entry(item_no=None))], first=9)) == [
        *initial_rows,
        (3, 1, 9, None),
    ]


def test_multi_file_backlog_uses_single_write_and_respects_intake_limit(
    spark, tmp_path
):
    folder = backlog(tmp_path / "landing", 43, files=4)
    with written_plans() as plans:
        events = JOBS["turnover_event_stream"](
            spark, folder, str(tmp_path), intake_limit=10
        )
    assert count_event_writes(plans) == 1
    assert [
        spark.read.text(str(path)).count() for path in sorted(tmp_path.glob("events/*"))
    ] == [10, 10, 10, 10, 3]
    assert_matches_sql(events, folder, load_expected_sql("turnover_event_stream"))


@pytest.mark.parametrize("replicated", [False, True])
def test_master_update_during_backlog_applies_to_next_batch(
    spark, tmp_path, replicated
):
    landing = LandingZone(spark, backlog(tmp_path / "landing", 11))
    topic = ParquetTopic(str(tmp_path / "events"))
    replica_args = (master_replica(str(tmp_path / "replica")), str(tmp_path / "state"))
    batch_sizes = []
    masters = (
        ReplicatedMasters(landing.masters(), *replica_args)
        if replicated
        else FullRefreshMasters(landing.masters())
    )

    def on_batch(_, size: int) -> None:
        batch_sizes.append(size)
        assert topic.read(spark).count() == sum(batch_sizes)
        if len(batch_sizes) == 2:
            write_landing(
                landing.folder,
                item_changes=messages(
                    [change(make_source_row(ITEM, "I1", "Axe"))], ITEM.topic, 1
                ),
            )

    settings = StreamSettings(
        str(tmp_path / "checkpoint"), trigger=None, intake_limit=2
    )
    start_enrichment(
        spark, landing.ledger, masters, json_sink(topic), settings, report=on_batch
    ).awaitTermination()
    labels = rows_of(
        decode_events(topic.read(spark)).select("document_no", "item_name")
    )
    assert labels == [
        (f"{number:03}", "Saw" if number < 4 else "Axe") for number in range(11)
    ]
    assert batch_sizes == [2, 2, 2, 2, 2, 1] and not list(
        tmp_path.glob("events/_draft*")
    )


def test_topic_mark_changes_when_nested_file_becomes_visible(spark, tmp_path):
    topic = ParquetTopic(str(tmp_path))
    nested_dir = tmp_path / "year" / "_day=1"
    nested_dir.mkdir(parents=True)
    initial_mark = topic.mark(spark)
    (nested_dir / "_unfinished").touch()
    assert topic.mark(spark) == initial_mark
    (nested_dir / "_unfinished").rename(nested_dir / "finished")
    assert topic.mark(spark) != initial_mark


def test_topic_without_offsets_is_rejected_when_ordering_is_required(
    spark, empty, tmp_path
):
    landing = LandingZone(spark, empty)
    unordered_topic = JsonLinesTopic(str(tmp_path))
    with pytest.raises(ValueError, match="no positions"):
        read_current_masters(spark, {VENDOR: unordered_topic})
    with pytest.raises(ValueError, match="no positions"):
        Service(
            landing.ledger,
            landing.masters() | {VENDOR: unordered_topic},
            unordered_topic,
            "state",
        )


def test_latest_version_resolves_from_stale_hint_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(str(tmp_path), "id bigint")
    fs = HadoopFileSystem(spark, str(tmp_path))
    for _ in range(3):
        table.append(spark.range(1))
    fs.write_text(f"{tmp_path}/_latest", "", overwrite=True)
    assert table.version(spark).number == 3
    fs.write_text(f"{tmp_path}/_latest", "1", overwrite=True)
    monkeypatch.delattr(HadoopFileSystem, "last_name")
    table.append(spark.range(1))
    assert table.read(spark).count() == 4


def test_master_refresh_measures_only_changed_rows(spark, tmp_path, monkeypatch):
    def write_vendors(start_offset, *names):
        changes = [
            change(make_source_row(VENDOR, f"V{number}", name))
            for number, name in enumerate(names)
        ]
        return write_landing(
            tmp_path / "landing",
            vendor_changes=messages(changes, VENDOR.topic, start_offset),
        )

    replica = Replica(
        str(tmp_path / "replica"), MASTER_SCHEMA, MASTER_KEY, recent_limit=5
    )
    topics = LandingZone(spark, write_vendors(0, *"abcdefgh")).masters(VENDOR)
    masters = ReplicatedMasters(topics, replica, str(tmp_path / "state"))
    masters.current(spark)
    of_stored = MasterSnapshot.of_stored
    row_counts = []
    monkeypatch.setattr(
        MasterSnapshot,
        "of_stored",
        lambda df: row_counts.append(df.count()) or of_stored(df),
    )
    write_vendors(8, "z")
    assert rows_of(masters.current(spark).records.select("label")) == [
        (name,) for name in "bcdefghz"
    ]
    assert row_counts == [1]


def test_rerun_reads_only_new_offsets_including_late_arrivals(spark, tmp_path):
    loaded = [
        *messages("ab", partition=0),
        *messages("cd", partition=1),
        *messages("e", first=9, partition=2),
    ]
    new = [
        *messages("f", first=50_000, partition=1),
        *messages("g", first=3, partition=2),
    ]
    ledger = LandingZone(
        spark, write_landing(tmp_path, value_entry_changes=loaded + new)
    ).ledger.read(spark)
    pending = filter_new_messages(ledger, make_df(spark, loaded)).select("msg_value")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(msg_offset,49152\)",
        explain_plan(pending),
    )
    assert "EqualTo(msg_partition,0)" not in explain_plan(pending)
    assert rows_of(pending) == [("f",), ("g",)]


def enrichment_plan(spark, folder):
    landing = LandingZone(spark, folder)
    masters = MasterSnapshot.take(read_current_masters(spark, landing.masters()))
    with written_plans() as plans:
        events = enrich(
            DerivedRows(landing.ledger.read(spark), turnover_lines), masters
        )
    assert not plans
    assert_matches_sql(events, folder, load_expected_sql("turnover_event_table"))
    return explain_plan(events).partition("== Initial Plan ==")[0]


def test_small_masters_are_broadcast_once_for_all_lookups(spark, awkward):
    assert enrichment_plan(spark, awkward).count("BroadcastExchange") == 1


def test_large_masters_are_joined_without_broadcast_or_materializing_lines(
    spark, as_if_large, awkward
):
    assert "Broadcast" not in enrichment_plan(spark, awkward)
