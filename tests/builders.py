"""Builders for small test inputs. All names, codes and amounts in the tests are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyflow.functions.utc import to_datetime
from tallyflow.schemas import (
    LEDGER,
    MESSAGE_SCHEMA,
    SALE,
    STORE_SCHEMA,
    TIME,
    SourceTable,
)
from tallyflow.sources.landing import CHANGE_ARCHIVES, FEED_ARCHIVE

LANDING_SCHEMAS = {
    **dict.fromkeys(CHANGE_ARCHIVES, MESSAGE_SCHEMA),
    FEED_ARCHIVE: "msg_offset bigint, msg_partition bigint, msg_time timestamp, msg_value string",
    "turnover_store": STORE_SCHEMA,
    "budget_upload": "file_name string, line_no bigint, line_text string",
    "lookup_entries": "lookup_name string, lookup_key string, lookup_label string",
    "access_rules": "rule_id bigint, role_name string, dimension_name string, allowed_value string",
    "customer": "c_custkey bigint, c_name string",
    "orders": "o_orderkey bigint, o_orderdate timestamp",
    "lineitem": "l_orderkey bigint, l_quantity double",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, matching the output of `rows_of`."""
    return to_datetime(text).replace(tzinfo=None)


def millis(text: str) -> int:
    return round(to_datetime(text).timestamp() * 1000)


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    columns = dict(column.split() for column in schema.split(", "))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str = MESSAGE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def add_parquet_file(
    folder: str | Path, rows: Iterable[dict | tuple], schema: str = MESSAGE_SCHEMA
) -> None:
    """Atomically add a Parquet file to a directory, so that a running stream never reads a partial file."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    file_name = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(rows, schema), Path(folder, f"_{file_name}"))
    Path(folder, f"_{file_name}").rename(Path(folder, file_name))


def write_landing(folder: str | Path, **tables: Sequence[dict | tuple]) -> str:
    """Append rows to landing tables. Omitted tables are created empty if missing and otherwise left unchanged."""
    assert set(tables) <= set(LANDING_SCHEMAS)
    for name, schema in LANDING_SCHEMAS.items():
        path = Path(folder, f"{name}.parquet")
        if name in tables or not path.exists():
            add_parquet_file(path, tables.get(name, []), schema)
    return str(folder)


def make_source_row(table: SourceTable, *values, **named_values) -> dict:
    """Build a row in the ERP source format from values given in field order or by column name."""
    row = {
        field.source: value for field, value in zip(table.fields, values, strict=False)
    }
    return row | {
        field.source: named_values[field.name] for field in table.pick(*named_values)
    }


def entry(entry_no: int | None = 1, **overrides) -> dict:
    """Build a ledger row that defaults to a simple sale."""
    defaults = {
        "posting_date": millis("2024-01-01"),
        "document_type": 2,
        "item_no": "I1",
        "source_no": "C1",
        "sales_amount": 100.0,
        "quantity": -1.0,
        "location_code": "L1",
        "document_no": "D1",
    }
    return make_source_row(LEDGER, entry_no, **(defaults | overrides))


def change(
    after=None, before=None, op: str | None = "c", lsn: str | None = None
) -> str:
    payload = {
        "before": before,
        "after": after,
        "source": {"change_lsn": lsn},
        "op": op,
    }
    return json.dumps(
        {"schema": {"type": "struct"}, "payload": payload}, ensure_ascii=False
    )


def make_event(time: str | None = "2024-01-01", **overrides) -> str:
    """Build the JSON payload of a published event that defaults to a simple sale."""
    return json.dumps(
        {TIME: time, "transaction_type": SALE, **overrides}, ensure_ascii=False
    )


def messages(
    values: Iterable[str | None],
    topic: str = LEDGER.topic,
    first: int = 0,
    partition: int = 0,
    at: str = "2024-08-01",
) -> list[dict]:
    """Build messages with consecutive offsets in a single partition."""
    metadata = {"topic": topic, "msg_partition": partition, "msg_time": to_datetime(at)}
    return [
        metadata | {"msg_offset": offset, "msg_value": value}
        for offset, value in enumerate(values, first)
    ]


def make_rollup_row(
    time: str = "2024-01-01", sales: float | None = 1.0, count: int = 1, **overrides
) -> dict:
    """Build a rollup store row that defaults to a simple sale."""
    row = {
        TIME: to_datetime(time),
        "transaction_type": SALE,
        "total_sales_turnover": sales,
        "transaction_count": count,
    }
    return row | overrides
