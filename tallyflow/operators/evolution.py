"""Schema evolution for a typed change table: each new source field becomes a column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.jsontext import (
    STRING_MARKER,
    mark_strings,
    parse_object,
    quote_numbers,
)
from tallyflow.operators.changes import decode, has_image
from tallyflow.schemas import POSITION_SCHEMA, Field, fields_ddl
from tallyflow.sources.batches import AppendOnlyTable, Batch

# A source that exceeds this limit is encoding data in field names, which cannot be modelled as columns.
MAX_ADDED_COLUMNS = 10_000


@dataclass(frozen=True)
class EvolvingTable:
    """A table of CDC row images at `path`, with `declared` fields typed and all others stored as strings.

    Unlike Spark column names, source field names can differ only by case or contain any character. The n-th
    added field is therefore stored as `added_n`, and a catalogue table records the original names.
    """

    path: str
    declared: Sequence[Field]

    @property
    def catalogue(self) -> AppendOnlyTable:
        return AppendOnlyTable(f"{self.path}/columns", "column_no int, field string")

    def added_fields(self, spark: SparkSession) -> dict[str, str]:
        """Map each added source field to its column name."""
        return {
            field: f"added_{column_no}"
            for column_no, field in sorted(self.catalogue.read(spark).collect())
        }

    def load(self, messages: DataFrame, load_no: int) -> None:
        """Append the messages that have a row image. Loads are idempotent and never rewrite existing files."""
        spark = messages.sparkSession
        batch = Batch("load", load_no)
        known_fields = self.added_fields(spark)
        field_names = (
            _with_scalars(messages)
            .select(F.explode(F.map_keys("scalars")).alias("marked"))
            .distinct()
        )
        field_names = field_names.select(F.substr("marked", F.lit(2)).alias("field"))
        unseen = field_names.filter(
            ~F.col("field").isin(
                [*known_fields, *(field.source for field in self.declared)]
            )
        )
        new_fields = sorted(field for (field,) in unseen.take(MAX_ADDED_COLUMNS + 1))
        if len(known_fields) + len(new_fields) > MAX_ADDED_COLUMNS:
            raise ValueError(
                f"the messages have more than {MAX_ADDED_COLUMNS} undeclared fields"
            )
        if new_fields:
            numbered = spark.range(1).select(
                F.posexplode(F.lit(new_fields)).alias("place", "field")
            )
            self.catalogue.append(
                numbered.withColumn(
                    "column_no", F.col("place") + len(known_fields) + 1
                ),
                batch,
            )

        column_map = self.added_fields(spark)
        decoded = _with_scalars(decode(messages, self.declared).filter(has_image()))
        values = {
            column: _strip_marker(F.col("scalars")[STRING_MARKER + field])
            for field, column in column_map.items()
        }
        metadata = {"load_no": F.lit(load_no), "added_columns": F.lit(len(column_map))}
        self._rows(column_map).append(decoded.withColumns(values | metadata), batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows with the latest schema. A column is null in rows loaded before it was added."""
        return self._rows(self.added_fields(spark)).read(spark)

    def _rows(self, column_map: dict[str, str]) -> AppendOnlyTable:
        fields = [
            *self.declared,
            *(Field(field, column) for field, column in column_map.items()),
        ]
        schema = (
            f"{POSITION_SCHEMA}, load_no int, added_columns int, {fields_ddl(fields)}"
        )
        return AppendOnlyTable(f"{self.path}/rows", schema)


def _with_scalars(messages: DataFrame) -> DataFrame:
    """Add `scalars`, a map of the row image's scalar fields. Keys and string values start with `STRING_MARKER`."""
    payload, before, after = (
        STRING_MARKER + name for name in ("payload", "before", "after")
    )
    envelope_schema = f"struct<`{payload}`: struct<`{before}`: map<string, string>, `{after}`: map<string, string>>>"
    parsed = messages.select(
        "*",
        parse_object(quote_numbers(mark_strings(F.col("msg_value"))), envelope_schema),
    )
    image = F.coalesce(
        F.col("document")[payload][after], F.col("document")[payload][before]
    )
    scalars = F.map_filter(
        image, lambda _, value: ~F.left(value, F.lit(1)).isin("{", "[")
    )
    return parsed.select(*messages.columns, scalars.alias("scalars"))


def _strip_marker(value: Column) -> Column:
    return F.when(value.startswith(STRING_MARKER), F.substr(value, F.lit(2))).otherwise(
        value
    )
