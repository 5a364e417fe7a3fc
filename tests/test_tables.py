"""Tests for tables and scratch storage: read isolation under concurrent, failed and retried writes."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyflow.session import scoped_settings
from tallyflow.sources.batches import AppendOnlyTable, Batch
from tallyflow.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    get_shared_folder,
    temporary_steps,
)
from tallyflow.sources.versioned import ConcurrentWriteError, VersionedTable
from tests.builders import make_df
from tests.comparison import rows_of

SCHEMA = "part int, value string"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


@pytest.fixture
def table(tmp_path, rows) -> VersionedTable:
    table = VersionedTable(str(tmp_path / "table"), SCHEMA, "part")
    table.append(rows((1, "a"), (2, "b")))
    return table


@pytest.mark.parametrize("kind", [AppendOnlyTable, VersionedTable])
def test_batch_append_is_idempotent_and_atomic(spark, tmp_path, rows, kind):
    table = kind(str(tmp_path / "table"), SCHEMA)
    assert rows_of(table.read(spark)) == []
    failing_df = rows((1, "a"), (2, None)).withColumn(
        "value", F.coalesce("value", F.raise_error("task fails"))
    )
    with pytest.raises(Exception, match="task fails"):
        table.append(failing_df, Batch("loader", 0))
    assert rows_of(table.read(spark)) == []

    batches = [
        Batch("loader", 0),
        Batch("loader", 0),
        Batch("other", 0),
        Batch("loader", 1),
    ]
    assert [table.append(rows((n, "a")), batch) for n, batch in enumerate(batches)] == [
        1,
        0,
        1,
        1,
    ]
    assert rows_of(table.read(spark)) == [(0, "a"), (2, "a"), (3, "a")]


def test_reads_use_snapshot_isolation(spark, table, rows):
    snapshot_df = table.read(spark)
    replaced_paths = table.version(spark).folders(["1"])
    table.version(spark).replace(["1"], rows((1, "new")))
    assert rows_of(snapshot_df) == [(1, "a"), (2, "b")]
    assert rows_of(table.read(spark)) == [(1, "new"), (2, "b")]
    assert table.version(spark).unused_paths() == [
        f"{table.path}/_versions/000000000001.json",
        *replaced_paths,
    ]


def test_table_remains_usable_after_deleting_unused_paths(spark, table, rows):
    table.overwrite(rows((1, "new")))
    for path in map(Path, table.version(spark).unused_paths()):
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    table.append(rows((2, "later")))
    assert rows_of(table.read(spark)) == [(1, "new"), (2, "later")]


def test_partition_replace_preserves_concurrent_appends(spark, table, rows):
    base_version = table.version(spark)
    table.append(rows((1, "late")))
    base_version.replace(["1"], rows((1, "new")))
    assert rows_of(table.read(spark)) == [(1, "late"), (1, "new"), (2, "b")]


def test_second_concurrent_replace_of_same_partition_fails(spark, table, rows):
    first_snapshot = table.version(spark)
    second_snapshot = table.version(spark)
    first_snapshot.replace(["1"], rows((1, "first")))
    with pytest.raises(ConcurrentWriteError):
        second_snapshot.replace(["1"], rows((1, "second")))
    assert rows_of(table.read(spark)) == [(1, "first"), (2, "b")]


def test_concurrent_appends_preserve_all_rows(spark, table, rows):
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(table.append, [rows((3, str(n))) for n in range(6)]))
    assert rows_of(table.version(spark).read(["3"])) == [(3, str(n)) for n in range(6)]


def test_finds_table_by_path_and_rejects_layout_mismatch(spark, table, tmp_path):
    assert VersionedTable.find(spark, table.path) == table
    assert VersionedTable.find(spark, str(tmp_path / "nothing")) is None
    with pytest.raises(ValueError, match="layout"):
        VersionedTable(table.path, SCHEMA, "part", layout="16 buckets").read(spark)


def test_materializes_to_shared_folder_and_cleans_up_only_temporary_results(
    spark, rows
):
    def exists_on_disk(df) -> bool:
        return all(
            Path(uri.removeprefix("file://")).exists() for uri in df.inputFiles()
        )

    retained_df = materialize(rows((1, "a")))
    with temporary_steps(spark):
        temporary_df = materialize(retained_df)
        assert exists_on_disk(temporary_df)
    assert exists_on_disk(retained_df) and not exists_on_disk(temporary_df)
    assert spark.conf.get(SHARED_FOLDER_SETTING) in retained_df.inputFiles()[0]


def test_shared_folder_setting_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(spark)


def test_scoped_settings_are_restored_after_error(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.sql.runSQLOnFiles": "false"}
    with pytest.raises(ZeroDivisionError), scoped_settings(spark, settings):
        assert {key: spark.conf.get(key) for key in settings} == settings
        raise ZeroDivisionError
    assert [spark.conf.get(key) for key in settings] == ["8", "true"]
