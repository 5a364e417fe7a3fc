"""Balance shards by byte size using Karmarkar-Karp differencing, co-locating identical texts.

The few heavy groups are assigned first. The rest are hashed into buckets of bounded size (the `lot` column), and
each bucket is balanced in its own task, offsetting its share of the imbalance left by the heavy groups.
"""

from __future__ import annotations

import heapq
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.tasks import (
    Columns,
    map_groups,
    store,
    materialize_result,
    unique_column_name,
)
from tallyflow.session import get_shuffle_partitions

# A group is heavy if fewer than this many groups of its size fit in one shard's share of a bucket.
_MIN_GROUPS_TO_BALANCE = 8
_ASSIGNMENT_SCHEMA = "digest binary, lot bigint, shard int, rows bigint, rows_before bigint, bytes bigint"


def karmarkar_karp(sizes: np.ndarray, initial_loads: np.ndarray) -> np.ndarray:
    """Return the bin index of each item, balancing bins that start with `initial_loads`.

    Each item starts as its own partial partition. The two with the largest spread are merged, pairing the largest
    subset of one with the smallest of the other, until a single partition remains.
    """
    num_items = len(sizes)
    num_bins = len(initial_loads)
    tiebreaker = count()
    # A subset is identified by its highest member. Bins are indexed after the items, and -1 is the empty subset.
    parents = np.arange(num_items + num_bins + 1)
    singletons = np.argsort(sizes, kind="stable").tolist()
    heap: list[tuple] = []

    def push(sums: np.ndarray, subsets: np.ndarray) -> None:
        order = np.argsort(sums, kind="stable")
        heapq.heappush(
            heap,
            (
                sums[order[0]] - sums[order[-1]],
                next(tiebreaker),
                sums[order],
                subsets[order],
            ),
        )

    def pop_max_spread() -> tuple[np.ndarray, np.ndarray]:
        if not singletons or heap and -heap[0][0] >= sizes[singletons[-1]]:
            return heapq.heappop(heap)[2:]
        sums = np.zeros(num_bins)
        subsets = np.full(num_bins, -1)
        subsets[-1] = singletons.pop()
        sums[-1] = sizes[subsets[-1]]
        return sums, subsets

    push(initial_loads.astype(float), num_items + np.arange(num_bins))
    for _ in range(num_items):
        (sums, subsets), (other_sums, other_subsets) = (
            pop_max_spread(),
            pop_max_spread(),
        )
        merged = np.maximum(subsets, other_subsets[::-1])
        parents[np.minimum(subsets, other_subsets[::-1])] = merged
        push(sums + other_sums[::-1], merged)
    while parents[:num_items].min(initial=num_items) < num_items:
        parents = parents[parents]
    return parents[:num_items] - num_items


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    overhead: int = 16,
    groups_per_task: int = 50_000,
) -> DataFrame:
    """Add `size` (UTF-8 bytes of the text plus `overhead`), a zero-based `shard` and a consecutive `slot` within it.

    Rows with identical texts share a shard, even if they alone exceed its target size; null text is treated as empty.
    Every row gets a unique slot, including duplicates and rows with a null id. The result is independent of row order.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = documents.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = F.octet_length(text).cast("bigint") + overhead
    # Salt each group by id so that no single task has to number every duplicate of a text.
    salted_key = F.struct(
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.pmod(F.xxhash64("doc_id"), get_shuffle_partitions(spark)).alias("salt"),
    )
    grouped = documents.select(salted_key.alias("piece"), size.alias("size")).groupBy(
        "piece.digest", "piece.salt"
    )
    piece_stats = grouped.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    key_col = unique_column_name(documents, "piece")
    first_slot_col = unique_column_name(documents, "first_slot")
    assignments = materialize_result(
        spark, lambda: _assign_pieces(store(piece_stats), num_shards, groups_per_task)
    )

    keyed_df = documents.withColumns({key_col: salted_key, "size": size}).drop("shard")
    slot_offset = F.row_number().over(Window.partitionBy(key_col).orderBy("doc_id")) - 1
    assigned_df = keyed_df.join(
        assignments.toDF(key_col, "shard", first_slot_col), key_col, "left"
    )
    return assigned_df.withColumn("slot", F.col(first_slot_col) + slot_offset).drop(
        key_col, first_slot_col
    )


def write_shards(assigned_df: DataFrame, folder: str) -> None:
    """Write the result of `assign_shards` as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def _assign_pieces(
    piece_stats: DataFrame, num_shards: int, groups_per_task: int
) -> DataFrame:
    """Return the shard and first slot of each piece (the rows that share a digest and salt)."""
    groups = store(
        piece_stats.groupBy("digest").agg(
            F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")
        )
    )
    group_count, total_bytes = groups.agg(
        F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))
    ).first()
    num_buckets = group_count // groups_per_task + 1
    is_heavy = F.col("bytes") > total_bytes / min(
        num_buckets * num_shards * _MIN_GROUPS_TO_BALANCE, groups_per_task
    )

    heavy_df = groups.where(is_heavy).withColumn("lot", F.lit(-1))
    heavy_df = store(
        map_groups(
            heavy_df,
            ["lot"],
            partial(_assign_bucket, np.zeros(num_shards)),
            _ASSIGNMENT_SCHEMA,
        )
    )
    loads = np.zeros(num_shards)
    for shard, load in heavy_df.groupBy("shard").sum("bytes").collect():
        loads[shard] = load
    light_df = groups.where(~is_heavy).withColumn(
        "lot", F.pmod(F.xxhash64("digest"), num_buckets)
    )
    assign_light = partial(_assign_bucket, loads / max(total_bytes - loads.sum(), 1))
    assignments = heavy_df.union(
        store(map_groups(light_df, ["lot"], assign_light, _ASSIGNMENT_SCHEMA))
    )

    def count_rows_before(partition_col: str, order_col: str):
        return F.sum("rows").over(
            Window.partitionBy(partition_col).orderBy(order_col)
        ) - F.col("rows")

    bucket_counts = assignments.groupBy("shard", "lot").agg(F.sum("rows").alias("rows"))
    bucket_offsets = bucket_counts.select(
        "shard", "lot", count_rows_before("shard", "lot").alias("lot_start")
    )
    piece_offsets = piece_stats.select(
        "digest", "salt", count_rows_before("digest", "salt").alias("piece_start")
    )
    return (
        assignments.join(bucket_offsets, ["shard", "lot"])
        .join(piece_offsets, "digest")
        .select(
            F.struct("digest", "salt").alias("piece"),
            "shard",
            (F.col("lot_start") + F.col("rows_before") + F.col("piece_start")).alias(
                "first_slot"
            ),
        )
    )


def _assign_bucket(head_start_per_byte: np.ndarray, lot: pa.Table) -> Columns:
    groups = lot.sort_by("digest").to_pandas()
    # Permute the shards per bucket; otherwise the same shard would get every bucket's leftover bytes.
    shard_order = np.random.default_rng(int(groups["lot"][0]) + 1).permutation(
        len(head_start_per_byte)
    )
    sizes = groups["bytes"].to_numpy()
    groups["shard"] = shard_order[
        karmarkar_karp(sizes, head_start_per_byte[shard_order] * sizes.sum())
    ]
    groups["rows_before"] = groups.groupby("shard")["rows"].cumsum() - groups["rows"]
    return [
        groups[name].to_numpy()
        for name in ("digest", "lot", "shard", "rows", "rows_before", "bytes")
    ]
