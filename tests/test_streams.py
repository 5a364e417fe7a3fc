"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import re
from pathlib import Path

import pytest

from tallyflow.operators.store import RollupStore
from tallyflow.plans.catalog import jobs
from tallyflow.plans.expected import load_expected_sql
from tallyflow.schemas import COUNT, CUSTOMER, ITEM, POSITION, VENDOR
from tallyflow.session import scoped_settings
from tallyflow.sources.landing import LandingZone
from tallyflow.sources.scratch import new_scratch_path
from tallyflow.sources.topics import JsonLinesTopic
from tallyflow.sources.versioned import ConcurrentWriteError
from tallyflow.streaming.bursts import DocumentSessions
from tallyflow.streaming.corrections import deduplicate_by_digest
from tallyflow.streaming.enrichment import FullRefreshMasters, start_enrichment
from tallyflow.streaming.ingest import reject_table, start_ingest
from tallyflow.streaming.runner import StreamSettings
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    change,
    entry,
    make_event,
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
)
from tests.conftest import LARGE_DATA_SETTINGS

JOBS = jobs()
STREAMING_JOBS = ("value_entry_changes", "turnover_feed")


def simulate_crash_before_commit(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between the sink write and the batch commit."""
    for commits_dir in output_dir.rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def run_in_three_increments(spark, tmp_path: Path, job_name: str):
    """Run a job after each third of the out-of-order messages lands, simulating a crash on the second run."""
    tables = generate_edge_case_tables(seed=9)
    output_dir = tmp_path / "output"
    landing_dir = write_landing(
        tmp_path / "landing",
        **{key: rows for key, rows in tables.items() if key not in STREAMING_JOBS},
    )
    for increment in range(3):
        write_landing(
            landing_dir, **{key: tables[key][increment::3] for key in STREAMING_JOBS}
        )
        result_df = JOBS[job_name](spark, landing_dir, str(output_dir))
        if increment == 1:
            simulate_crash_before_commit(output_dir)
    return result_df, landing_dir


def test_deduplicates_across_batches_and_restarts(spark, tmp_path):
    deduplicated_df, landing_dir = run_in_three_increments(
        spark, tmp_path, "resent_change_dedup_stream"
    )
    assert_matches_sql(
        deduplicated_df.drop(*POSITION),
        landing_dir,
        load_expected_sql("distinct_ledger_changes"),
    )
    common_columns = [name for name in deduplicated_df.columns if name != "change_lsn"]
    all_changes = rows_of(
        JOBS["ledger_change_decode"](spark, landing_dir).select(*common_columns)
    )
    assert set(rows_of(deduplicated_df.select(*common_columns))) < set(all_changes)


def test_deduplicates_within_each_task_before_shuffle(spark):
    df = spark.range(90_000, numPartitions=2).selectExpr(
        "binary(string(if(id % 3 = 0, 0, id))) AS digest", "id"
    )
    deduplicated_df = deduplicate_by_digest(df)
    assert rows_of(deduplicated_df) == [(n,) for n in range(90_000) if n % 3 or n == 0]
    assert re.search(
        r"ShuffleQueryStage.*rowCount=6.00E\+4", explain_plan(deduplicated_df)
    )


def test_update_without_amount_change_nets_to_zero(spark, tmp_path):
    sale = entry()
    renumbered_sale = entry(document_no="D2")
    changelog = messages(
        [
            change(sale),
            change(renumbered_sale, sale, "u"),
            change(renumbered_sale, sale, "u"),
        ]
    )
    totals_df = JOBS["net_turnover_stream"](
        spark, write_landing(tmp_path, value_entry_changes=changelog)
    )
    assert rows_of(totals_df.select("net_sales", "net_entries")) == [(100.0, 1)]


def test_uses_rocksdb_state_store_without_changing_caller_session(
    spark, awkward, tmp_path
):
    conf_before = spark.conf.getAll
    JOBS["intake_windows_stream"](spark, awkward, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )
    assert spark.conf.getAll == conf_before


def test_sales_return_drops_customer_from_ranking(spark, tmp_path):
    def ingest_and_get_top_customer(*events: str):
        landing_dir = write_landing(
            tmp_path / "landing", turnover_feed=messages(events)
        )
        return rows_of(
            JOBS["live_top_customers_stream"](
                spark, landing_dir, str(tmp_path), places=1
            ).select("customer_no")
        )

    assert ingest_and_get_top_customer(
        make_event(customer_no="A", sales_turnover=9),
        make_event(customer_no="B", sales_turnover=5),
    ) == [("A",)]
    assert ingest_and_get_top_customer(
        make_event(customer_no="A", sales_turnover=-6, transaction_type="SALE_RETURN")
    ) == [("B",)]


def test_late_event_merges_two_sessions(spark, tmp_path):
    def ingest_and_get_sessions(*arrival_times: str):
        feed_messages = [
            row
            for ts in arrival_times
            for row in messages([make_event(document_no="D1", item_no="I1")], at=ts)
        ]
        landing_dir = write_landing(tmp_path / "landing", turnover_feed=feed_messages)
        return rows_of(
            JOBS["document_bursts_stream"](spark, landing_dir, str(tmp_path)).select(
                "events", "distinct_items"
            )
        )

    assert ingest_and_get_sessions("2024-12-02T10:00", "2024-12-02T11:00") == [
        (1, 1),
        (1, 1),
    ]
    assert ingest_and_get_sessions("2024-12-02T10:30") == [(3, 1)]


def test_batch_reaggregates_only_affected_documents(spark, tmp_path):
    for documents in (["D1", "D2", "D3"], ["D1", "D3"]):
        landing_dir = write_landing(
            tmp_path / "landing",
            turnover_feed=messages(make_event(document_no=d) for d in documents),
        )
        JOBS["document_bursts_stream"](spark, landing_dir, str(tmp_path))
    summaries_df = DocumentSessions(f"{tmp_path}/30-minutes").summaries.live(spark)
    rewrite_status_df = summaries_df.selectExpr(
        "document_no", "events", "msg_offset > 0"
    )
    assert rows_of(rewrite_status_df) == [
        ("D1", 2, True),
        ("D2", 1, False),
        ("D3", 2, True),
    ]


def test_enriches_each_batch_with_current_master_data(spark, tmp_path):
    landing = LandingZone(spark, write_landing(tmp_path / "landing"))
    masters = FullRefreshMasters(landing.masters())
    item_names = []
    batch_reports = []
    scratch_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
    step_dirs_before = set(scratch_dir.glob("step-*"))

    def sink(events_df, _) -> int:
        item_names.append(rows_of(events_df.select("item_name")))
        return len(item_names[-1])

    def run_enrichment(**tables) -> None:
        write_landing(landing.folder, **tables)
        settings = StreamSettings.catch_up(str(tmp_path / "checkpoint"))
        query = start_enrichment(
            spark,
            landing.ledger,
            masters,
            sink,
            settings,
            report=lambda *args: batch_reports.append(args),
        )
        query.awaitTermination()

    run_enrichment()
    run_enrichment(value_entry_changes=messages([change(entry()), None]))
    item_changes = messages([change(make_source_row(ITEM, "I1", "Saw"))], ITEM.topic)
    run_enrichment(
        value_entry_changes=messages([change(entry())], first=2),
        item_changes=item_changes,
    )
    run_enrichment()
    assert item_names == [[("UNKNOWN",)] * 2, [("Saw",)]]
    assert [event_count for _, event_count in batch_reports] == [2, 1]
    assert len(set(scratch_dir.glob("step-*")) - step_dirs_before) == 1


def test_ingest_quarantines_invalid_messages_and_auto_compacts(spark, tmp_path):
    for start_offset in (0, 2):
        landing_dir = write_landing(
            tmp_path / "landing",
            turnover_feed=messages(
                [make_event(), make_event("1/1/24")], first=start_offset
            ),
        )
    store = RollupStore(str(tmp_path / "store"))
    rejects = reject_table(str(tmp_path / "rejects"))
    settings = StreamSettings(
        str(tmp_path / "checkpoint"), trigger=None, intake_limit=2
    )
    start_ingest(
        spark,
        LandingZone(spark, landing_dir).feed,
        store,
        rejects,
        settings,
        compact_after=2,
    ).awaitTermination()
    assert rows_of(store.read(spark).select(COUNT)) == [(2,)]
    assert store.table.version(spark).number == 3
    assert rows_of(rejects.read(spark).select("msg_offset", "reason")) == [
        (1, "bad_time"),
        (3, "bad_time"),
    ]


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["small masters", "large masters"]
)
def test_end_to_end_pipeline_reads_each_message_and_event_once(
    spark, tmp_path, settings
):
    changelog = messages(change(entry(entry_no)) for entry_no in range(5))
    item_changes = messages([change(make_source_row(ITEM, "I1", "Saw"))], ITEM.topic)
    landing_dir = write_landing(
        tmp_path, value_entry_changes=changelog, item_changes=item_changes
    )
    with scoped_settings(spark, settings), started_streams() as queries:
        dashboard_df = JOBS["ledger_to_dashboard"](spark, landing_dir)
    assert [count_input_messages(query) for query in queries] == [5, 5]
    assert_matches_sql(
        dashboard_df, landing_dir, load_expected_sql("ledger_to_dashboard")
    )


@pytest.mark.parametrize("limit", [100, 5], ids=["one batch", "several batches"])
def test_ingest_counts_duplicates_and_preserves_rejected_payloads_after_crash(
    spark, tmp_path, limit
):
    # The malformed messages are synthetic test data.
    reject_reasons = {
        "": "not_json",
        "cut {": "not_json",
        make_event(None): "no_time",
        make_event("1/1/24"): "bad_time",
    }
    feed_path = tmp_path / "feed.json"
    feed_path.write_text(
        "\n".join(
            [
                *reject_reasons,
                make_event(item_no=None),
                make_event(item_no=""),
                make_event("0001-01-01"),
            ]
            * 2
        )
    )
    store = RollupStore(str(tmp_path / "store"))
    rejects = reject_table(str(tmp_path / "rejects"))
    settings = StreamSettings(
        str(tmp_path / "checkpoint"), trigger=None, intake_limit=limit
    )
    for _ in range(2):
        start_ingest(
            spark, JsonLinesTopic(str(feed_path)), store, rejects, settings
        ).awaitTermination()
        simulate_crash_before_commit(tmp_path)
    assert rows_of(store.read_merged(spark).select("item_no", COUNT)) == [
        (None, 2),
        (None, 2),
        ("", 2),
    ]
    assert rows_of(rejects.read(spark).select("msg_value", "reason")) == sorted(
        [*reject_reasons.items()] * 2
    )


def test_ingest_continues_after_compaction_write_conflict(spark, tmp_path, monkeypatch):
    def raise_write_conflict(*_):
        raise ConcurrentWriteError

    monkeypatch.setattr(RollupStore, "compact", raise_write_conflict)
    landing_dir = write_landing(tmp_path, turnover_feed=messages([make_event()]))
    assert rows_of(JOBS["rollup_ingest_stream"](spark, landing_dir).select(COUNT)) == [
        (1,)
    ]


def test_routing_creates_tables_only_for_selected_topics(spark, awkward, tmp_path):
    report_df = JOBS["change_topic_routing"](
        spark, awkward, str(tmp_path), topics=["erp.location"]
    )
    assert rows_of(
        report_df.filter("captured OR rows_written > 0").select("topic")
    ) == [("erp.location",)]
    assert [path.name for path in (tmp_path / "tables").iterdir()] == ["location"]


def test_out_of_order_change_does_not_restore_deleted_customer(spark, tmp_path):
    def ingest_and_get_customers(start_offset: int, *changes: str):
        landing_dir = write_landing(
            tmp_path / "landing",
            customer_changes=messages(changes, CUSTOMER.topic, start_offset),
        )
        replica_df = JOBS["master_replica_stream"](
            spark, landing_dir, str(tmp_path), [CUSTOMER.topic], keep_deleted=False
        )
        return rows_of(replica_df.select("code", "label"))

    customer = make_source_row(CUSTOMER, "C1", "Acme")
    assert ingest_and_get_customers(5, change(None, customer, "d"), None) == []
    assert ingest_and_get_customers(0, change(customer)) == []
    assert ingest_and_get_customers(
        9, change(make_source_row(CUSTOMER, "C1", "Acme anew"))
    ) == [("C1", "Acme anew")]


def test_stream_fails_to_start_without_required_settings(spark, empty):
    landing = LandingZone(spark, empty)
    settings = StreamSettings("checkpoint")
    assert (settings.trigger, settings.intake_limit) == ("1 minute", 10_000)
    topics = {
        table: topic for table, topic in landing.masters().items() if table != VENDOR
    }
    with pytest.raises(ValueError, match="no sink, no vendor topic"):
        start_enrichment(
            spark, landing.ledger, FullRefreshMasters(topics), None, settings
        )
    with pytest.raises(ValueError, match="checkpoint"):
        StreamSettings("")
