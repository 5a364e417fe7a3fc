"""Tests for the command-line interface."""

import pytest

from tallyflow.cli import main
from tallyflow.plans.catalog import jobs
from tests.builders import change, entry, messages, make_rollup_row, write_landing


@pytest.fixture
def folder(tmp_path) -> str:
    return write_landing(
        tmp_path / "landing",
        turnover_store=[
            make_rollup_row(sales=12.5, location_code="L01"),
            make_rollup_row(sales=99.0, location_code="L02"),
        ],
        value_entry_changes=messages([change(entry(document_type=12))]),
    )


def test_jobs_command_lists_and_describes_jobs(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        jobs()
    )
    main(["jobs", "store_backfill_days"])
    assert "start = '2024-12-01'" in capsys.readouterr().out


def test_run_command_accepts_settings_and_saves_result(spark, folder, tmp_path):
    settings = [
        'metrics=["net_sales"]',
        "dimensions=[]",
        "grain=null",
        'filters={"location_code": "L01"}',
    ]
    main(
        [
            "run",
            "semantic_metrics",
            folder,
            *settings,
            "--save",
            str(tmp_path / "chart"),
            "--format",
            "csv",
        ],
        spark,
    )
    assert [path.read_text() for path in (tmp_path / "chart").glob("*.csv")] == [
        "net_sales\n12.5\n"
    ]


def test_run_command_accepts_custom_document_types(spark, folder, capsys):
    main(["run", "ledger_turnover_lines", folder, 'types={"sales_invoice": 12}'], spark)
    assert "SALE" in capsys.readouterr().out


def test_sql_command_binds_parameters(spark, folder, capsys):
    main(
        [
            "sql",
            folder,
            "SELECT location_code FROM turnover_store WHERE total_sales_turnover > :x",
            "x=50",
        ],
        spark,
    )
    stdout = capsys.readouterr().out
    assert "L02" in stdout and "L01" not in stdout


def test_table_command_reads_by_path_and_lists_unused_paths(
    spark, folder, tmp_path, capsys
):
    store_path = str(tmp_path / "store")
    main(
        [
            "run",
            "store_compaction",
            folder,
            f"output={store_path}",
            'days=["2024-01-01"]',
            "--rows",
            "0",
        ],
        spark,
    )
    main(["table", store_path], spark)
    assert "99.0" in capsys.readouterr().out
    main(["table", store_path, "--unused"], spark)
    version_path, data_path = capsys.readouterr().out.splitlines()
    assert version_path == f"{store_path}/_versions/000000000001.json"
    assert data_path.startswith(store_path) and data_path.endswith("day=2024-01-01")


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (["run", "nonsense", "landing"], "there is no job"),
        (["run", "category_share", "landing", "year=2024"], "has no setting year"),
        (["run", "category_share", "landing", "year"], "is not NAME=VALUE"),
    ],
)
def test_reports_invalid_arguments_before_spark_starts(capsys, command, complaint):
    with pytest.raises(SystemExit, match="2"):
        main(command)
    assert complaint in capsys.readouterr().err
