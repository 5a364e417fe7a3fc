"""Chart transformations that need more than a simple group-by."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.labels import coalesce_unknown
from tallyflow.functions.money import coalesce_zero, ratio, total, to_cents
from tallyflow.functions.utc import TimeRange, explode_periods
from tallyflow.operators.joins import join_null_safe
from tallyflow.operators.ordering import SlicedWindow, top_n_per_group
from tallyflow.operators.rollup import aggregate_to_grain, rollup_aggregates
from tallyflow.sources.scratch import materialize


def share_of(amount_col: str, *partition_cols: str) -> Column:
    """Return an amount's share of its group total. Intended for totals by low-cardinality dimensions."""
    return ratio(
        F.col(amount_col), F.sum(amount_col).over(Window.partitionBy(*partition_cols))
    )


def pad_missing_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Add an otherwise null row for each value, so that every value appears when grouping by `column`."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )
    return df.unionByName(placeholders, allowMissingColumns=True)


def trend(
    store: DataFrame, grains: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Aggregate the store by `grain` and `period_start`. Daily totals are computed once and then rolled up."""
    daily = aggregate_to_grain(store, "day", dimensions).select(
        "*", explode_periods("day", grains)
    )
    return daily.groupBy("grain", "period_start", *dimensions).agg(*rollup_aggregates())


def aggregate_by_time_range(
    store: DataFrame, ranges: Mapping[str, TimeRange], metrics: Sequence[Column]
) -> DataFrame:
    """Compute metrics for each named time range in a single scan. Ranges may overlap or be empty."""
    range_names = F.array(
        *[F.when(period.holds(), name) for name, period in ranges.items()]
    )
    filtered = store.filter(
        reduce(or_, [period.covers(store) for period in ranges.values()])
    )
    tagged = filtered.withColumn("range_name", F.explode(range_names)).filter(
        F.col("range_name").isNotNull()
    )
    return (
        pad_missing_values(tagged, "range_name", list(ranges))
        .groupBy("range_name")
        .agg(*metrics)
    )


def lag_months(
    value_col: str, month_col: str, keys: Sequence[str], months: int
) -> Column:
    """Return the group's value `months` calendar months earlier, or null if that month has no row.

    Expects rows to be unique by keys and month, so window partitions are bounded by the number of months.
    """
    window = Window.partitionBy(*keys).orderBy(
        F.year(month_col) * 12 + F.month(month_col)
    )
    return F.max(value_col).over(window.rangeBetween(-months, -months))


def fixed_histogram(
    df: DataFrame, amount_col: str, low: float, high: float, num_buckets: int
) -> DataFrame:
    """Compute the `count` and `total` of amounts, rounded to cents, in equal-width buckets from `low` to `high`.

    Bucket 0 is the underflow bucket and the last is the overflow bucket. Empty buckets are included.
    """
    amount_cents = to_cents(F.col(amount_col))
    bucket = F.width_bucket(
        amount_cents, F.lit(low * 100.0), F.lit(high * 100.0), num_buckets
    ).cast("int")
    bucketed = df.filter(F.col(amount_col).isNotNull()).select(
        bucket.alias("bucket"), amount_cents.alias("value")
    )

    def get_boundary(index: Column) -> Column:
        return F.when(
            index.between(0, num_buckets), low + index * float(high - low) / num_buckets
        )

    return (
        pad_missing_values(bucketed, "bucket", range(num_buckets + 2))
        .groupBy("bucket")
        .agg(
            get_boundary(F.col("bucket") - 1).alias("lower_bound"),
            get_boundary(F.col("bucket")).alias("upper_bound"),
            F.count("value").alias("count"),
            (total("value") / 100).alias("total"),
        )
    )


def box_plot(df: DataFrame, keys: Sequence[str], amount_col: str) -> DataFrame:
    """Compute each group's `count`, exact quartiles, whiskers and `outliers` for amounts rounded to cents.

    Quartiles use the nearest-rank method. Whiskers extend to the most extreme amounts within
    1.5 times the interquartile range (IQR) of the box. No task has to hold an entire group.
    """
    value = F.col("value")
    count = F.col("count")
    quartiles = ("lower_quartile", "median", "upper_quartile")
    window = SlicedWindow(keys, ["value"])
    value_counts = window.cut(
        df.dropna(subset=[amount_col])
        .groupBy(*keys, to_cents(F.col(amount_col)).alias("value"))
        .count()
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum(count).alias("size"))
    ranked = join_null_safe(
        window.sum_before(value_counts, below=count), group_sizes, keys
    )
    group_quartiles = ranked.groupBy(*keys).agg(
        *[
            F.min(
                F.when(
                    (F.col("below") + count) * 4 >= F.col("size") * quartile_no, value
                )
            ).alias(name)
            for quartile_no, name in enumerate(quartiles, start=1)
        ]
    )
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    is_inlier = value.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    return (
        join_null_safe(value_counts, group_quartiles, keys)
        .groupBy(*keys)
        .agg(
            F.sum(count).alias("count"),
            (F.min(F.when(is_inlier, value)) / 100).alias("lower_whisker"),
            *[(F.max(name) / 100).alias(name) for name in quartiles],
            (F.max(F.when(is_inlier, value)) / 100).alias("upper_whisker"),
            F.sum(F.when(is_inlier, 0).otherwise(count)).alias("outliers"),
        )
    )


def subtotals(
    leaves: DataFrame, levels: Sequence[str], metrics: Sequence[Column], amount_col: str
) -> DataFrame:
    """Roll up metrics to every node of a hierarchy, adding its `depth` and its `parent_share` of `amount_col`."""
    depth = len(levels) - F.bit_count(F.grouping_id())
    nodes = materialize(leaves.rollup(*levels).agg(depth.alias("depth"), *metrics))

    def get_path_prefix(length: Column) -> Column:
        return F.when(
            length >= 0, F.slice(F.array(*levels), 1, F.greatest(length, F.lit(0)))
        )

    parents = nodes.filter(F.col("depth") < len(levels)).select(
        get_path_prefix(F.col("depth")).alias("parent"),
        F.col(amount_col).alias("parent_amount"),
    )
    return (
        nodes.withColumn("parent", get_path_prefix(F.col("depth") - 1))
        .join(parents, "parent", "left")
        .select(
            *nodes.columns,
            ratio(F.col(amount_col), F.col("parent_amount")).alias("parent_share"),
        )
    )


def flow_links(df: DataFrame, stage_cols: Sequence[str], amount_col: str) -> DataFrame:
    """Build Sankey links between the values of consecutive stage columns, with their `flow` and `from_share`."""
    links = [
        F.struct(
            F.lit(stage).alias("stage"),
            coalesce_unknown(src).alias("from_node"),
            coalesce_unknown(dst).alias("to_node"),
        )
        for stage, (src, dst) in enumerate(pairwise(stage_cols), start=1)
    ]
    flows = (
        df.select(F.inline(F.array(*links)), amount_col)
        .groupBy("stage", "from_node", "to_node")
        .agg(total(amount_col).alias("flow"))
    )
    return flows.withColumn("from_share", share_of("flow", "stage", "from_node"))


def rank_axis_labels(totals: DataFrame, label_col: str, metric_col: str) -> DataFrame:
    """Rank axis labels by label and by metric, ascending and descending. Scales to any number of labels.

    Null labels sort last, and metric ties are broken by label. Three sort orders are ranked
    in one pass; descending label ranks are derived by reversing the ascending ones.
    """
    totals = materialize(totals.select(label_col, metric_col))
    sort_keys = {
        "label_asc": F.lit(0.0),
        "metric_asc": F.col(metric_col),
        "metric_desc": 0.0 - F.col(metric_col),
    }
    orderings = [
        F.struct(F.lit(name).alias("order"), sort_key.alias("lead"))
        for name, sort_key in sort_keys.items()
    ]
    window = SlicedWindow(["order"], ["lead", F.col(label_col).asc_nulls_last()])
    numbered = window.sum_before(
        window.cut(totals.select("*", F.inline(F.array(*orderings)))), ahead=F.lit(1)
    )
    ranks = numbered.groupBy(label_col, metric_col).agg(
        *[
            F.max(F.when(F.col("order") == name, F.col("ahead") + 1)).alias(name)
            for name in sort_keys
        ]
    )
    reversed_rank = totals.agg(F.count(label_col)).scalar() + 1 - F.col("label_asc")
    label_desc = F.when(F.col(label_col).isNull(), F.col("label_asc")).otherwise(
        reversed_rank
    )
    return ranks.select(
        label_col,
        metric_col,
        "label_asc",
        label_desc.alias("label_desc"),
        "metric_asc",
        "metric_desc",
    )


def top_n_with_other(
    totals: DataFrame, keys: Sequence[str], label_col: str, amount_col: str, n: int
) -> DataFrame:
    """Return each group's top `n` amounts, rounded to cents and ranked by `place`, plus an unlabelled "other" row.

    `members` is the number of labels a row represents. The "other" row is the group total minus its
    top rows, which avoids fully sorting any group.
    """
    cent_totals = totals.select(
        *keys,
        label_col,
        F.lit(1).alias("members"),
        to_cents(F.col(amount_col)).alias(amount_col),
    )
    top = top_n_per_group(
        cent_totals, keys, [F.col(amount_col).desc(), F.col(label_col)], n
    )
    negated_top = top.select(
        *keys,
        (-F.col("members")).alias("members"),
        (-F.col(amount_col)).alias(amount_col),
    )
    remainder = (
        cent_totals.drop(label_col)
        .unionByName(negated_top)
        .withColumn("place", F.lit(n + 1))
    )
    return (
        top.unionByName(remainder, allowMissingColumns=True)
        .groupBy(*keys, "place", label_col)
        .agg(
            F.sum("members").alias("members"),
            (F.sum(amount_col) / 100).alias(amount_col),
        )
        .filter(F.col("members") > 0)
    )


def fill_calendar(
    daily: DataFrame, keys: Sequence[str], amount_col: str, last_day: date | None = None
) -> DataFrame:
    """Fill each group's missing days with a zero amount.

    The date spine runs from the earliest day across all groups to `last_day`, which defaults to the
    latest day across all groups. `day_no` is the zero-based day index.
    """
    daily = materialize(daily)
    end_date = F.max("day") if last_day is None else F.lit(last_day)
    start_epoch_day, span_days = daily.agg(
        F.unix_date(F.min("day")), F.datediff(end_date, F.min("day"))
    ).first()
    date_spine = (
        daily.select(*keys)
        .distinct()
        .withColumn("day_no", F.explode(F.sequence(F.lit(0), F.lit(span_days or 0))))
        .withColumn(
            "day", F.date_from_unix_date(F.col("day_no") + (start_epoch_day or 0))
        )
    )
    return join_null_safe(date_spine, daily, [*keys, "day"], "left").withColumn(
        amount_col, coalesce_zero(amount_col)
    )
