"""Helpers for running NumPy code on size-limited blocks in Spark tasks and materializing the results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyflow.llm.arrays import is_run_start, lengths_to_offsets
from tallyflow.session import scoped_defaults
from tallyflow.sources.scratch import ScratchTables, materialize

BLOCK_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_LIBRARY_PARENT = str(Path(__file__).resolve().parents[2])

Columns = Sequence[pa.Array | np.ndarray | list]


def prepare(spark: SparkSession) -> None:
    """Limit the Arrow batch size if not configured, and add this library to the workers' PYTHONPATH in local mode."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BLOCK_BYTES))
    sc = spark.sparkContext
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.partition("[")[0] == "local" and _LIBRARY_PARENT not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, _LIBRARY_PARENT])


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Return a function that converts columns to a record batch matching the given Spark schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                values.cast(arrow_type)
                if isinstance(values, pa.Array)
                else pa.array(values, arrow_type)
            )
            for values, arrow_type in zip(columns, arrow_schema.types, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return build_batch


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks whose total `text` size exceeds `block_bytes` by at most one row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(byte_offsets // block_bytes)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches and build a DataFrame from the columns it yields."""
    prepare(df.sparkSession)
    build_batch = make_batch_builder(schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each block and build a DataFrame from the columns it returns. Requires a `text` column."""
    return map_partitions(
        df, lambda batches: map(func, iter_blocks(batches, block_bytes)), schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group and build a DataFrame from the columns it returns. The caller must limit group sizes."""
    prepare(df.sparkSession)
    build_batch = make_batch_builder(schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches([build_batch(func(group))]), schema
    )


def with_computed(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    *extra_cols: Column | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` by applying `func` to blocks of `text` and `extra_cols`."""
    prepare(df.sparkSession)
    build_batch = make_batch_builder(schema)

    def apply_to_blocks(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), names=["text", *map(str, range(1, len(arrays)))]
        )
        chunks = [
            build_batch(func(*block.columns)).to_struct_array()
            for block in iter_blocks([batch], block_bytes)
        ]
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on its result.
    udf = F.arrow_udf(apply_to_blocks, schema).asNondeterministic()
    result_col = unique_column_name(df, "computed")
    computed = df.withColumn(result_col, udf(F.col("text").cast("string"), *extra_cols))
    return computed.withColumns(
        {name: F.col(result_col)[name] for name in StructType.fromDDL(schema).names}
    ).drop(result_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def store(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage, clean up its upstream shuffle files and read it back."""
    with scoped_defaults(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize(df)


def materialize_result(
    spark: SparkSession, build_result: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by `build_result`, then remove its intermediate tables."""
    scratch_tables = ScratchTables()
    try:
        with scratch_tables.recording():
            result = build_result()
        return store(result)
    finally:
        scratch_tables.remove(spark)
