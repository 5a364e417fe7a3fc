"""Bounded-size sketches for approximate distinct counts, set cardinalities, quantiles and histograms.

Each task pre-aggregates its own rows and only sketches are shuffled, so skewed groups add no extra cost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.money import coalesce_zero

# 2^14 registers or retained values give a standard error of about 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A KLL sketch of this size has a rank error of about 0.3%.
QUANTILE_SKETCH_SIZE = 1_000
# Number of finer-grained quantiles used to estimate each histogram bin's count.
_STEPS_PER_BIN = 20


def _hash_value(value: Column) -> Column:
    """Hash non-null values so that empty strings, which sketches would otherwise skip, are counted."""
    return F.when(value.isNotNull(), F.xxhash64(value))


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch that can be stored and merged."""
    return F.hll_sketch_agg(_hash_value(value), SKETCH_PRECISION)


def merged_distinct_count(sketch_col: str) -> Column:
    """Merge a group's `distinct_sketch` sketches and estimate the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def set_sketch(value: Column) -> Column:
    """Aggregate non-null values into a theta sketch, which also supports set operations."""
    return F.theta_sketch_agg(_hash_value(value), SKETCH_PRECISION)


def estimate_overlap_sizes(
    left: Column, right: Column
) -> tuple[Column, Column, Column, Column]:
    """Estimate the union, intersection, left-only and right-only cardinalities of two `set_sketch` sketches."""
    return (
        F.theta_sketch_estimate(F.theta_union(left, right, SKETCH_PRECISION)),
        F.theta_sketch_estimate(F.theta_intersection(left, right)),
        F.theta_sketch_estimate(F.theta_difference(left, right)),
        F.theta_sketch_estimate(F.theta_difference(right, left)),
    )


def quantile_sketch(amount: Column) -> Column:
    """Aggregate non-null amounts into a KLL sketch that can be stored and merged."""
    return F.kll_sketch_agg_double(amount, QUANTILE_SKETCH_SIZE)


def merged_quantiles(
    sketch_col: str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Merge a group's `quantile_sketch` sketches and return the `events` count and the named quantiles."""
    merged = F.kll_merge_agg_double(sketch_col)
    estimates = [
        F.kll_sketch_get_quantile_double(merged, F.lit(p)).alias(name)
        for name, p in probabilities.items()
    ]
    return [F.kll_sketch_get_n_double(merged).alias("events"), *estimates]


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's exact non-null count as `events`, plus one approximate quantile per named probability."""
    estimates = F.percentile_approx(
        amount_col, list(probabilities.values()), QUANTILE_ACCURACY
    )
    summary_df = (
        df.dropna(subset=[amount_col])
        .groupBy(*keys)
        .agg(F.count("*").alias("events"), estimates.alias("all"))
    )
    return summary_df.select(
        *keys,
        "events",
        *[F.col("all")[i].alias(name) for i, name in enumerate(probabilities)],
    )


def equal_depth_histogram(
    df: DataFrame, keys: Sequence[str], amount_col: str, max_bins: int
) -> DataFrame:
    """Compute an approximate equal-depth histogram with up to `max_bins` bins per group, in a single pass.

    Each bin covers (`lower_bound`, `upper_bound`]; the first also includes its lower bound.
    A very frequent value produces duplicate bounds, which collapse into one larger bin.
    """
    num_steps = max_bins * _STEPS_PER_BIN
    # The quantile at each step's midpoint represents that step's share of the rows.
    midpoints = F.expr(
        "array("
        + ", ".join(f"{(step + 0.5) / num_steps}D" for step in range(num_steps))
        + ")"
    )
    summary_df = (
        df.dropna(subset=[amount_col])
        .withColumn(amount_col, F.col(amount_col) + 0.0)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("amounts"),
            F.min(amount_col).alias("least"),
            F.max(amount_col).alias("greatest"),
            F.percentile_approx(amount_col, midpoints, QUANTILE_ACCURACY).alias(
                "steps"
            ),
        )
    )
    inner_bounds = F.filter(
        "steps", lambda _, step: (step > 0) & (step % _STEPS_PER_BIN == 0)
    )
    bounds_df = summary_df.withColumn(
        "bounds", F.array_distinct(F.array_append(inner_bounds, F.col("greatest")))
    )
    bins_df = bounds_df.select(
        "*", F.posexplode("bounds").alias("index", "upper_bound")
    )
    previous_bound = F.get("bounds", F.col("index") - 1)

    def estimate_cumulative_count(bound: Column) -> Column:
        fraction = F.size(F.filter("steps", lambda value: value <= bound)) / num_steps
        return coalesce_zero(F.round(fraction * F.col("amounts"))).cast("bigint")

    return bins_df.select(
        *keys,
        (F.col("index") + 1).alias("bin_no"),
        F.coalesce(previous_bound, "least").alias("lower_bound"),
        "upper_bound",
        (
            estimate_cumulative_count(F.col("upper_bound"))
            - estimate_cumulative_count(previous_bound)
        ).alias("events"),
    )
