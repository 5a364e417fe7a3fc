"""Skew-resistant joins and rankings for data where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.session import get_shuffle_partitions

MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 50


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, salting hot keys by `salt_by` to spread them across tasks.

    Only the `MAX_HOT_KEYS` most frequent keys are broadcast; any key beyond them holds less than 1/`MAX_HOT_KEYS`
    of the rows. `sizes` optionally provides precomputed row counts per key in a `size` column.
    """
    if sizes is None:
        sizes = df.groupBy(key).agg(F.count("*").alias("size"))
    salts_needed = F.least(
        F.ceil(F.col("size") / ROWS_PER_SALT),
        F.lit(4 * get_shuffle_partitions(df.sparkSession)),
    )
    top_keys = (
        sizes.filter(F.col("size") > ROWS_PER_SALT)
        .orderBy(F.desc("size"), key)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = F.broadcast(top_keys.select(key, salts_needed.alias("slices")))
    num_salts = F.coalesce("slices", F.lit(1))
    salted_df = df.join(hot_keys, key, "left").withColumn(
        "slice", F.pmod(F.xxhash64(salt_by), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys, key, "left").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("slices")
        .join(replicated_df.drop("slices"), [key, "slice"], how)
        .drop("slice")
    )


def keep_most_frequent(
    counts: DataFrame, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return at most `limit` rows with the highest `count` in each group. Ties are kept or dropped together.

    The cutoff is computed from a histogram of the counts, so no task has to rank an entire group.
    """
    histogram = counts.groupBy(*by, "count").agg(F.count("*").alias("rows"))
    rank = F.sum("rows").over(
        Window.partitionBy(F.lit(0), *by).orderBy(F.desc("count"))
    )
    within_limit = histogram.withColumn("rank", rank).filter(F.col("rank") <= limit)
    cutoffs = within_limit.groupBy(*by).agg(F.min("count").alias("cut"))
    with_cutoffs = (
        counts.join(cutoffs, list(by))
        if by
        else counts.withColumn("cut", cutoffs.scalar())
    )
    return with_cutoffs.filter(F.col("count") >= F.col("cut")).drop("cut")
