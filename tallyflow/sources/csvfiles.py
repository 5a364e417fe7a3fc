"""CSV I/O: line-by-line reads of uploads, and lossless exports that distinguish nulls from empty strings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyflow.sources.scratch import materialize

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str, max_rows_per_file: int = 1_000_000) -> None:
    """Write CSV files to a new directory. Nulls are written as empty fields and empty strings as `""`.

    Multiline CSV files are not splittable, so files are kept small.
    """
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=max_rows_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by `write_csv`, failing on records that do not match the schema."""
    # Use a unique sentinel for nullValue; otherwise Spark also reads `""` as null.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, multiLine=True, mode="FAILFAST")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files in a directory as rows of `file_name`, 1-based `line_no` and `line_text`.

    Large files are split across tasks. Lines are numbered within each split and then offset by the
    line counts of the preceding splits.
    """
    lines_df = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("piece"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("line_text"),
        )
    )
    last_line_no = F.sum("length").over(
        Window.partitionBy("file_name").orderBy("piece")
    )
    offsets_df = (
        lines_df.groupBy("file_name", "piece")
        .agg(F.count("*").alias("length"), F.max("row").alias("last_row"))
        .select("file_name", "piece", (last_line_no - F.col("last_row")).alias("shift"))
    )
    joined_df = lines_df.join(materialize(offsets_df), ["file_name", "piece"])
    return joined_df.select(
        "file_name", (F.col("row") + F.col("shift")).alias("line_no"), "line_text"
    )
