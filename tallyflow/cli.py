"""Command-line interface to list and run jobs, execute SQL, run the streaming service and inspect stored tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators.turnover import DocumentTypes
from tallyflow.plans.catalog import jobs
from tallyflow.plans.dashboards.exploration import adhoc_sql_session
from tallyflow.session import build_session
from tallyflow.sources.csvfiles import write_csv
from tallyflow.sources.scratch import temporary_steps
from tallyflow.sources.versioned import VersionedTable
from tallyflow.streaming.service import Service

SessionFactory = Callable[[], SparkSession]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session or a new one. Exit with status 2 on invalid settings."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyflow").setLevel(logging.INFO)
    try:
        arguments.command(
            arguments,
            lambda: spark or build_session(arguments.master, dict(arguments.conf)),
        )
    except ValueError as error:
        parser.error(str(error))


def _list_jobs(arguments: argparse.Namespace, _: SessionFactory) -> None:
    if arguments.job is None:
        summaries = [
            f"{name:<29} {inspect.getdoc(job).splitlines()[0]}\n"
            for name, job in sorted(jobs().items())
        ]
        print("".join(summaries), end="")
        return
    job = _get_job(arguments.job)
    print(inspect.getdoc(job))
    for setting in _get_job_settings(job).values():
        print(f"  {setting.name} = {setting.default!r}")


def _run_job(arguments: argparse.Namespace, session: SessionFactory) -> None:
    job = _get_job(arguments.job)
    supported = _get_job_settings(job)
    if unknown := [name for name, _ in arguments.settings if name not in supported]:
        raise ValueError(
            f"{arguments.job} has no setting {', '.join(unknown)}; it has: {', '.join(supported) or 'none'}"
        )
    settings = {
        name: _parse_setting_value(supported[name], text)
        for name, text in arguments.settings
    }
    spark = session()
    with temporary_steps(spark):
        _output_result(job(spark, arguments.folder, **settings), arguments)


def _run_sql(arguments: argparse.Namespace, session: SessionFactory) -> None:
    parameters = {
        name: _parse_json_or_text(text) for name, text in arguments.parameters
    }
    spark = session()
    with temporary_steps(spark):
        _output_result(
            adhoc_sql_session(
                spark, arguments.folder, arguments.statement, parameters, arguments.role
            ),
            arguments,
        )


def _run_service(arguments: argparse.Namespace, session: SessionFactory) -> None:
    Service.from_toml(arguments.settings.read_text(encoding="utf-8")).run(session())


def _read_table(arguments: argparse.Namespace, session: SessionFactory) -> None:
    spark = session()
    table = VersionedTable.find(spark, arguments.path)
    if table is None:
        raise ValueError(f"there is no versioned table at {arguments.path}")
    if arguments.unused:
        for path in table.version(spark).unused_paths():
            print(path)
    else:
        _output_result(table.read(spark), arguments)


def _output_result(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save is None:
        df.show(arguments.rows, truncate=False)
    elif arguments.format == "csv":
        write_csv(df, arguments.save)
    else:
        df.write.format(arguments.format).save(arguments.save)


def _get_job(name: str) -> Callable[..., DataFrame]:
    if (job := jobs().get(name)) is None:
        raise ValueError(f"there is no job {name!r}; `tallyflow jobs` lists them")
    return job


def _get_job_settings(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _parse_setting_value(setting: inspect.Parameter, text: str) -> object:
    if setting.annotation in ("str", "str | None"):
        return None if text == "null" else text
    value = _parse_json_or_text(text)
    return (
        DocumentTypes(**value) if isinstance(setting.default, DocumentTypes) else value
    )


def _parse_json_or_text(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyflow", description="Sales and purchase turnover on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    key_value_options = {
        "type": _parse_key_value,
        "nargs": "*",
        "metavar": "NAME=VALUE",
        "help": "a value is JSON or plain text",
    }

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to this new folder"
    )
    output_parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    output_parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to print when nothing is saved",
    )

    jobs_parser = subparsers.add_parser(
        "jobs", help="list the jobs, or describe one with its settings"
    )
    jobs_parser.add_argument("job", nargs="?")
    jobs_parser.set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", parents=[output_parser], help="run a job on a landing folder"
    )
    run_parser.add_argument("job")
    run_parser.add_argument("folder")
    run_parser.add_argument("settings", **key_value_options)
    run_parser.set_defaults(command=_run_job)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[output_parser],
        help="answer read-only SQL on a landing folder's store",
    )
    sql_parser.add_argument("folder")
    sql_parser.add_argument("statement")
    sql_parser.add_argument("parameters", **key_value_options)
    sql_parser.add_argument("--role", help="see only the rows that this role may see")
    sql_parser.set_defaults(command=_run_sql)

    stream_parser = subparsers.add_parser(
        "stream", help="run the enrichment and ingest streams without end"
    )
    stream_parser.add_argument(
        "settings", type=Path, help="a TOML file like examples/service.toml"
    )
    stream_parser.set_defaults(command=_run_service)

    table_parser = subparsers.add_parser(
        "table",
        parents=[output_parser],
        help="read a versioned table, such as the store",
    )
    table_parser.add_argument("path")
    table_parser.add_argument(
        "--unused",
        action="store_true",
        help="list the paths that its current version does not need",
    )
    table_parser.set_defaults(command=_read_table)
    return parser
