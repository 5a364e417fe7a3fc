"""Traverse hierarchies in which each record has at most one parent, such as bill-to chains and category trees.

Links may reference missing parents or form cycles. Each iteration doubles the distance covered (pointer jumping),
so a chain of a million links takes about twenty iterations. Each one is materialized to truncate the lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.joins import join_salted
from tallyflow.sources.scratch import materialize


def valid_links(records: DataFrame) -> DataFrame:
    """Return the (`code`, `parent_code`) pairs whose parent is non-empty and exists in `records`."""
    existing_codes = records.select(F.col("code").alias("parent_code"))
    links = records.filter(F.col("parent_code") != "").join(
        existing_codes, "parent_code", "left_semi"
    )
    return links.select("code", "parent_code")


def find_roots(records: DataFrame) -> DataFrame:
    """Return each `code` with its root (`end_code`), the `hops` to that root and a `circular` flag.

    If a chain leads into a cycle, its root is the smallest code in the cycle.
    """
    links = materialize(valid_links(records))
    resolved, cyclic = _traverse_links(links)
    resolved = resolved.withColumn("circular", F.lit(False))
    if not cyclic.isEmpty():
        # A record that is its own smallest ancestor is the root of a cycle. Drop its link to break the cycle.
        non_roots = cyclic.filter(F.col("smallest") != F.col("code")).select("code")
        resolved_cyclic, _ = _traverse_links(
            materialize(links.join(non_roots, "code", "left_semi"))
        )
        cycle_roots = cyclic.filter(F.col("smallest") == F.col("code")).select(
            "code", F.col("code").alias("end_code"), F.lit(0).alias("hops")
        )
        resolved = resolved.unionByName(
            resolved_cyclic.unionByName(cycle_roots).withColumn("circular", F.lit(True))
        )
    return (
        records.select("code")
        .join(resolved, "code", "left")
        .select(
            "code",
            F.coalesce("end_code", "code").alias("end_code"),
            F.coalesce("circular", F.lit(False)).alias("circular"),
            F.coalesce("hops", F.lit(0)).cast("int").alias("hops"),
        )
    )


def _traverse_links(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split linked records into those that reach a root and those that lead into a cycle.

    The first DataFrame has `end_code` and `hops`; the second has the `smallest` reachable code.
    """
    active = links.select(
        "code",
        F.col("parent_code").alias("end_code"),
        F.lit(1).cast("bigint").alias("hops"),
        F.col("parent_code").alias("smallest"),
        F.lit(False).alias("ended"),
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        jump_table = reduce(DataFrame.unionByName, resolved_dfs, active).select(
            F.col("code").alias("end_code"),
            F.struct("end_code", "hops", "smallest", "ended").alias("ahead"),
        )
        reached_root = F.coalesce("ahead.ended", F.lit(True))
        updated = materialize(
            join_salted(active, jump_table, "end_code", "left").select(
                "code",
                F.coalesce("ahead.end_code", "end_code").alias("end_code"),
                (F.col("hops") + F.coalesce("ahead.hops", F.lit(0))).alias("hops"),
                F.least("smallest", "ahead.smallest").alias("smallest"),
                reached_root.alias("ended"),
                (reached_root | (F.col("ahead.smallest") < F.col("smallest"))).alias(
                    "progress"
                ),
            )
        )
        resolved_dfs.append(updated.filter("ended").drop("progress"))
        active = updated.filter(~F.col("ended")).drop("progress")
        if not updated.agg(F.bool_or("progress") & ~F.bool_and("ended")).first()[0]:
            return (
                reduce(DataFrame.unionByName, resolved_dfs).select(
                    "code", "end_code", "hops"
                ),
                active,
            )


def find_ancestors(records: DataFrame) -> DataFrame:
    """Return the transitive closure as distinct (`code`, `ancestor_code`) pairs, including self-pairs."""
    self_pairs = records.select(
        "code", F.col("code").alias("ancestor_code"), F.lit(0).alias("hops")
    )
    parent_pairs = valid_links(records).select(
        "code", F.col("parent_code").alias("ancestor_code"), F.lit(1).alias("hops")
    )
    pairs = materialize(self_pairs.unionByName(parent_pairs))
    max_hops = 1
    while not (frontier := pairs.filter(F.col("hops") == max_hops)).isEmpty():
        suffixes = pairs.select(
            F.col("code").alias("via"),
            "ancestor_code",
            (F.col("hops") + max_hops).alias("hops"),
        )
        extended = (
            frontier.select("code", F.col("ancestor_code").alias("via"))
            .join(suffixes, "via")
            .drop("via")
        )
        shortest_paths = (
            pairs.unionByName(extended)
            .groupBy("code", "ancestor_code")
            .agg(F.min("hops").alias("hops"))
        )
        pairs = materialize(shortest_paths)
        max_hops = max_hops * 2
    return pairs.select("code", "ancestor_code")
