"""Join helpers for tables too large to broadcast and for skewed keys, e.g. one key on a third of all rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.labels import coalesce_unknown
from tallyflow.functions.money import coalesce_zero
from tallyflow.session import get_shuffle_partitions
from tallyflow.sources.scratch import cached

# Maximum size in bytes of a broadcast table, unless overridden by the setting below.
BROADCAST_LIMIT = 128 << 20
BROADCAST_LIMIT_SETTING = "spark.tallyflow.broadcastLimit"
# For inputs up to this many rows, a semi join prefilters a large lookup table to avoid shuffling all of it.
FEW_ROWS = 200_000

# The limit when automatic broadcast joins are disabled; still large enough for the setup tables.
_CONSERVATIVE_BROADCAST_LIMIT = 1 << 20
# Per-record overhead in a broadcast hash table, in bytes, on top of the record's text.
_RECORD_OVERHEAD = 120
_SAMPLED_PER_PARTITION = 1_000
_SALTS_PER_PARTITION = 16
_KEY, _SALT = "_key", "_salt"


@dataclass(frozen=True)
class Lookup:
    """A lookup table: `records` has a unique key column and a value column, and is about `size` bytes.

    `pointer` is the join key expression for an input row, and `unpack` maps the value to the output column.
    """

    records: DataFrame
    size: int
    pointer: Column
    unpack: Callable[[Column], Column] = lambda value: value


@dataclass(frozen=True)
class DerivedRows:
    """A `source` and an expensive transformation of it, such as parsing. Counting and sampling run before `step`."""

    source: DataFrame
    step: Callable[[DataFrame], DataFrame]


def attach_lookups(rows: DataFrame | DerivedRows, **lookups: Lookup) -> DataFrame:
    """Add one column per named lookup, holding the matched value or null. No row is added or dropped.

    Small lookup tables are broadcast to avoid a shuffle. Large ones use a shuffle join, with hot
    keys detected by sampling and then salted. Shuffle joins run first, while the rows are still
    narrow.
    """
    derived = (
        rows if isinstance(rows, DerivedRows) else DerivedRows(rows, lambda df: df)
    )
    limit = broadcast_limit(derived.source.sparkSession)
    large_lookups = {
        name: lookup for name, lookup in lookups.items() if lookup.size > limit
    }
    rows = (
        _attach_by_shuffle(derived, large_lookups)
        if large_lookups
        else derived.step(derived.source)
    )
    for name, lookup in lookups.items():
        if name not in large_lookups:
            lookup_df = F.broadcast(lookup.records.toDF(_KEY, name))
            rows = rows.join(lookup_df, lookup.pointer == F.col(_KEY), "left").drop(
                _KEY
            )
    return rows.withColumns(
        {name: lookup.unpack(F.col(name)) for name, lookup in lookups.items()}
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum `broadcast_size`, in bytes, of a table that may be broadcast."""
    auto_disabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    )
    return int(
        spark.conf.get(
            BROADCAST_LIMIT_SETTING,
            str(_CONSERVATIVE_BROADCAST_LIMIT if auto_disabled else BROADCAST_LIMIT),
        )
    )


def broadcast_size(*string_cols: str) -> Column:
    """Return an aggregate that estimates the broadcast size of the given string columns, in bytes."""
    return coalesce_zero(
        F.sum(F.octet_length(F.concat_ws("", *string_cols)) + _RECORD_OVERHEAD)
    )


def join_salted(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join, salting the hot keys of `rows` to spread them across tasks. Reads `rows` more than once."""
    salts = _salts_per_key(_sample(rows, rows.count()).select(F.col(key).alias(_KEY)))
    return _join_with_salts(
        rows,
        F.col(key),
        rows.columns,
        lookup_df.withColumnRenamed(key, _KEY),
        salts,
        how,
    )


def _attach_by_shuffle(derived: DerivedRows, lookups: dict[str, Lookup]) -> DataFrame:
    count = derived.source.count()
    rows = base_df = derived.step(derived.source)
    sample_df = derived.step(_sample(derived.source, count))
    for name, lookup in lookups.items():
        key = lookup.pointer.alias(_KEY)
        lookup_df = lookup.records.toDF(_KEY, name)
        if count <= FEW_ROWS:
            lookup_df = lookup_df.join(
                base_df.select(key).distinct(), _KEY, "left_semi"
            )
        rows = _join_with_salts(
            rows,
            lookup.pointer,
            base_df.columns,
            lookup_df,
            _salts_per_key(sample_df.select(key)),
            "left",
        )
    return rows


def _sample(rows: DataFrame, count: int) -> DataFrame:
    return rows.sample(
        min(
            _SAMPLED_PER_PARTITION
            * get_shuffle_partitions(rows.sparkSession)
            / max(count, 1),
            1.0,
        ),
        seed=0,
    )


def _join_with_salts(
    rows: DataFrame,
    join_key: Column,
    hash_cols: Sequence[str],
    lookup_df: DataFrame,
    salts: Column,
    how: str,
) -> DataFrame:
    replicated_df = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), salts - 1))
    )
    # The salt depends only on row values, so a retried task partitions the rows the same way.
    salted_df = rows.withColumn(_KEY, join_key).withColumn(
        _SALT, F.pmod(F.hash(*hash_cols), salts)
    )
    return salted_df.join(replicated_df, [_KEY, _SALT], how).drop(_KEY, _SALT)


def _salts_per_key(sample_df: DataFrame) -> Column:
    """Return the salt count per key: one, unless the sample shows that the key fills half a shuffle partition.

    There can be at most about twice as many such hot keys as partitions. Each gets a salt count
    proportional to its row count, rounded up to a power of two so that a few set lookups cover all keys.
    """
    with cached(sample_df.groupBy(_KEY).count()) as counts:
        fill_ratio = (
            F.col("count")
            * get_shuffle_partitions(sample_df.sparkSession)
            / counts.agg(F.sum("count")).scalar()
        )
        tiers = (
            counts.withColumn("filled", fill_ratio)
            .filter(F.col("filled") >= 0.5)
            .groupBy(F.ceil(F.log2(F.col("filled") * _SALTS_PER_PARTITION)))
            .agg(F.collect_list(_KEY), F.bool_or(F.col(_KEY).isNull()))
            .collect()
        )
    branches = [
        F.when(
            F.when(F.col(_KEY).isNull(), has_null_key).otherwise(
                F.col(_KEY).isin(hot_keys)
            ),
            2**exponent,
        )
        for exponent, hot_keys, has_null_key in tiers
    ]
    return F.coalesce(*branches, F.lit(1))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on same-named columns using null-safe equality, so null matches null."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, avoiding a window that would put each group in one task.

    Spark only splits a skewed key when both join sides come from new shuffles. A plain join would
    reuse the aggregation's partitioning, whereas the null-safe join reshuffles the aggregates.
    """
    return join_null_safe(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def lookup_label(
    rows: DataFrame, lookup_df: DataFrame, map_name: str, code: str, label: str
) -> DataFrame:
    """Add the `label` column by looking up `code` in the named code-to-label map. Unmatched codes get UNKNOWN."""
    map_entries = lookup_df.filter(F.col("lookup_name") == map_name)
    labels = map_entries.select(
        F.col("lookup_key").alias(code), F.col("lookup_label").alias(label)
    )
    return rows.join(labels, code, "left").withColumn(label, coalesce_unknown(label))
