"""Parse and validate uploaded CSV lines against a user-declared schema."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.csvtext import csv_fields
from tallyflow.functions.generators import evaluate_once
from tallyflow.functions.utc import parse_iso_date, parse_iso_time
from tallyflow.operators.joins import Lookup, attach_lookups, broadcast_size
from tallyflow.sources.scratch import materialize

SHAPE_ERROR = "shape"

# Regex for the valid input of each primitive type. Whitespace is not trimmed.
_TYPE_PATTERNS = {
    "int": r"-?\d{1,9}",
    "bigint": r"-?\d{1,18}",
    "double": r"-?\d{1,300}(\.\d+)?",
    "boolean": "true|false",
}


@dataclass(frozen=True)
class UploadColumn:
    """A declared column, matched to the CSV header by exact `name`.

    Its `type` is string, int, bigint, double, boolean, decimal(p,s), date (ISO) or timestamp (ISO, or 13-digit
    epoch milliseconds).
    """

    name: str
    type: str = "string"
    required: bool = False

    def read(self, raw_value: Column) -> Column:
        """Parse a string as this column's type, returning null if it is invalid."""
        if self.type == "string":
            return raw_value
        if self.type == "date":
            return parse_iso_date(raw_value)
        if self.type == "timestamp":
            epoch_timestamp = F.timestamp_millis(
                F.when(raw_value.rlike(r"\A\d{13}\z"), raw_value.try_cast("bigint"))
            )
            return F.coalesce(epoch_timestamp, parse_iso_time(raw_value))
        return F.when(
            raw_value.rlike(rf"\A(?:{self._spelling()})\z"),
            raw_value.try_cast(self.type),
        )

    def _spelling(self) -> str:
        if decimal_match := re.fullmatch(r"decimal\((\d+), ?(\d+)\)", self.type):
            precision, scale = map(int, decimal_match.groups())
            return rf"-?\d{{1,{max(precision - scale, 1)}}}" + (
                rf"(\.\d{{1,{scale}}})?" if scale else ""
            )
        if self.type not in _TYPE_PATTERNS:
            raise ValueError(
                f"the column {self.name} has the unknown type {self.type!r}"
            )
        return _TYPE_PATTERNS[self.type]


def validate_lines(lines_df: DataFrame, columns: Sequence[UploadColumn]) -> DataFrame:
    """Return each non-empty data line with a struct of typed `values` and its validation errors in `faults`.

    `faults` lists the columns that fail to parse or are required but empty. A line whose field count differs
    from its header's has null values and the single error `shape`.
    """
    first_lines_df = lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("line_no"),
        F.min_by("line_text", "line_no").alias("text"),
    )
    headers_df = materialize(first_lines_df)
    header_names = csv_fields(F.col("text"))
    field_indices = F.array(
        *[
            F.array_position(header_names, column.name).cast("int") - 1
            for column in columns
        ]
    )
    layout = F.struct(
        "line_no",
        F.array_size(header_names).alias("width"),
        field_indices.alias("places"),
    )
    layouts_df = headers_df.select("file_name", layout)
    lookup_size = headers_df.agg(broadcast_size("file_name", "text")).first()[0]
    joined_df = attach_lookups(
        lines_df.filter(F.col("line_text") != ""),
        header=Lookup(layouts_df, lookup_size, F.col("file_name")),
    )

    field_count_matches = (F.array_size("fields") == F.col("header.width")).eqNullSafe(
        True
    )
    raw_values = F.when(
        field_count_matches,
        F.transform(
            "header.places", lambda index: F.nullif(F.get("fields", index), F.lit(""))
        ),
    )
    parsed_values, errors = [], []
    for i, column in enumerate(columns):
        raw_value = F.col("texts")[i]
        parsed_values.append(column.read(raw_value).alias(column.name))
        errors.append(
            F.when(
                F.col("values")[column.name].isNull()
                & (raw_value.isNotNull() | column.required),
                column.name,
            )
        )
    return (
        joined_df.filter(F.col("line_no") != F.col("header.line_no"))
        .withColumn("fields", evaluate_once(csv_fields(F.col("line_text"))))
        .withColumn("texts", evaluate_once(raw_values))
        .withColumn("values", evaluate_once(F.struct(*parsed_values)))
        .withColumn(
            "faults",
            F.when(field_count_matches, F.array_compact(F.array(*errors))).otherwise(
                F.lit([SHAPE_ERROR])
            ),
        )
        .select(*lines_df.columns, "values", "faults")
    )
