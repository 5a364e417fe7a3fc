"""Helpers for comparing job output with DuckDB query results on the same tables."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

CASE_SETTING = "spark.tests.case"


def query_duckdb(folder: str | Path, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB with each Parquet table in `folder` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to row tuples, with timestamps as naive UTC datetimes."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in table.columns
    ]
    return list(zip(*columns, strict=True))


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    return sort_rows(to_tuples(df.toArrow()))


def collect_records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a sorted list of dictionaries."""
    columns = df.columns
    return [dict(zip(columns, row, strict=True)) for row in rows_of(df)]


def explain_plan(df: DataFrame) -> str:
    """Return the `explain("formatted")` output directly, since capturing stdout is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def written_plans() -> Iterator[dict[str, list[str]]]:
    """Capture the query plan of every file write, including those in streams, keyed by the session's `CASE_SETTING`."""
    plans = defaultdict(list)

    def patch_writer(method_name: str):
        original_write = getattr(DataFrameWriter, method_name)

        def record_plan(writer, *args, **kwargs):
            plans[writer._df.sparkSession.conf.get(CASE_SETTING, "")].append(
                explain_plan(writer._df)
            )
            return original_write(writer, *args, **kwargs)

        return patch.object(DataFrameWriter, method_name, record_plan)

    with patch_writer("parquet"), patch_writer("text"), patch_writer("csv"):
        yield plans


@contextmanager
def started_streams() -> Iterator[list[StreamingQuery]]:
    """Capture the streaming queries started within the context."""
    queries = []
    original_start = DataStreamWriter.start

    def record_query(writer, *args, **kwargs):
        queries.append(original_start(writer, *args, **kwargs))
        return queries[-1]

    with patch.object(DataStreamWriter, "start", record_query):
        yield queries


def count_input_messages(query: StreamingQuery) -> int:
    """Count the messages a streaming query has read from its source, including repeated reads."""
    return sum(progress.numInputRows for progress in query.recentProgress)


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error cannot reorder them."""

    def sort_key(row: tuple):
        exact_values = [
            (v is not None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact_values, [round(v, 5) for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, folder: str | Path, sql: str) -> None:
    actual = df.toArrow()
    expected = query_duckdb(folder, sql)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def _schema_signature(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted
