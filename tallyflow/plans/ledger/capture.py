"""Initial snapshots for bootstrapping change data capture (CDC) on tables with existing rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyflow.operators.snapshot import read_snapshot, build_snapshot_messages
from tallyflow.sources.batches import Batch
from tallyflow.sources.landing import LandingZone
from tallyflow.sources.scratch import new_scratch_path
from tallyflow.sources.topics import ParquetTopic

SHOP_KEYS = {"customer": ("c_custkey",), "orders": ("o_orderkey",), "lineitem": ()}


def source_tables_snapshot(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    keys: Mapping[str, Sequence[str]] = SHOP_KEYS,
    prefix: str = "cdc.shop.",
) -> DataFrame:
    """Publish a full snapshot of each source table to its own topic, then read the topics back.

    `keys` maps each table name to its key columns, if any. Publishing is idempotent: a topic that
    already has its snapshot is left unchanged.
    """
    landing = LandingZone(spark, folder)
    output = output or new_scratch_path(spark, "capture")
    snapshots = []
    for table, key_columns in keys.items():
        source_df = landing.source_table(table)
        topic = ParquetTopic(f"{output}/{prefix}{table}")
        topic.create(spark)
        topic.publish(
            build_snapshot_messages(source_df, key_columns, prefix + table),
            Batch("snapshot", 0),
        )
        snapshots.append(read_snapshot(topic.read(spark), source_df.schema))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), snapshots)
