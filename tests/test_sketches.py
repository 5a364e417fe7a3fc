"""Tests that compare sketch-based estimates with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tallyflow.operators import sketches
from tallyflow.plans.estimates import summaries
from tallyflow.plans.expected import load_expected_sql
from tallyflow.schemas import CATEGORY
from tests.comparison import query_duckdb, to_tuples, rows_of


@pytest.fixture(params=["awkward", "large_sample"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(rows, key_length: int) -> dict:
    by_key = {row[:key_length]: row[key_length:] for row in rows}
    assert len(by_key) == len(rows) > 0
    return by_key


def query_exact_results(folder: str, query: str, key_length: int) -> dict:
    return index_by_key(to_tuples(query_duckdb(folder, query)), key_length)


def test_distinct_counts(spark, folder):
    expected = query_exact_results(
        folder,
        f"""SELECT grain, date_trunc(grain, day)::DATE, location_code, count(DISTINCT customer_no),
                   count(DISTINCT document_no), sum(transaction_count)::BIGINT
            FROM (SELECT *, unnest(['month', 'year']) AS grain FROM ({load_expected_sql("sales_rows")})) GROUP BY ALL""",
        3,
    )
    estimates = index_by_key(
        rows_of(summaries.approx_distinct_customers(spark, folder)), 3
    )
    assert estimates.keys() == expected.keys()
    for key, (*counts, transactions) in expected.items():
        assert estimates[key] == (
            *[pytest.approx(count, rel=0.05, abs=2) for count in counts],
            transactions,
        )


def test_customer_overlap(spark, folder):
    customers_by_category = query_exact_results(
        folder,
        f"""SELECT {CATEGORY}, list(customer_no) FILTER (year = 2023), list(customer_no) FILTER (year = 2024)
            FROM ({load_expected_sql("stored_rows")})
            WHERE transaction_type = 'SALE' AND customer_no IS NOT NULL AND year IN (2023, 2024) GROUP BY ALL""",
        1,
    )
    estimates = index_by_key(
        rows_of(summaries.approx_customer_overlap(spark, folder)), 1
    )
    assert estimates.keys() == customers_by_category.keys()
    for key, yearly_customers in customers_by_category.items():
        previous, current = (set(customers or ()) for customers in yearly_customers)
        sizes = tuple(
            map(
                len,
                (
                    previous | current,
                    previous & current,
                    previous - current,
                    current - previous,
                ),
            )
        )
        assert estimates[key] == pytest.approx(sizes, abs=max(2, 0.05 * sizes[0]))


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    id_col = F.col("id")
    sketch_df = spark.range(600_000).agg(
        sketches.set_sketch(F.when(id_col < 400_000, id_col)).alias("first"),
        sketches.set_sketch(F.when(id_col >= 300_000, id_col)).alias("second"),
        sketches.set_sketch(F.when(id_col < 0, id_col)).alias("nobody"),
        sketches.distinct_sketch(id_col).alias("all"),
    )
    ((size_bytes, *estimates),) = rows_of(
        sketch_df.select(
            F.greatest(F.length("first"), F.length("all")),
            F.hll_sketch_estimate("all"),
            *sketches.estimate_overlap_sizes(F.col("first"), F.col("second")),
            *sketches.estimate_overlap_sizes(F.col("nobody"), F.col("second")),
        )
    )
    assert size_bytes < 150_000
    assert estimates == pytest.approx(
        [600_000, 600_000, 100_000, 300_000, 200_000, 300_000, 0, 0, 300_000], rel=0.05
    )


def assert_rank_error_within_one_percent(estimates: dict, expected: dict) -> None:
    assert estimates.keys() == expected.keys()
    for key, (amounts,) in expected.items():
        count, *quantiles = estimates[key]
        assert count == len(amounts)
        for probability, estimate in zip(
            (0.25, 0.5, 0.75, 0.95), quantiles, strict=True
        ):
            min_rank = math.floor((probability - 0.01) * count)
            max_rank = math.ceil((probability + 0.01) * count)
            assert (
                amounts[max(min_rank, 1) - 1]
                <= estimate
                <= amounts[min(max_rank, count) - 1]
            )


def test_quantiles(spark, folder):
    expected = query_exact_results(
        folder,
        f"""SELECT date_trunc('month', __time)::DATE, {CATEGORY}, list_sort(list(sales_turnover))
            FROM ({load_expected_sql("timed_events")})
            WHERE transaction_type = 'SALE' AND sales_turnover IS NOT NULL GROUP BY ALL""",
        2,
    )
    assert_rank_error_within_one_percent(
        index_by_key(rows_of(summaries.approx_sale_quantiles(spark, folder)), 2),
        expected,
    )


def test_quantiles_merged_from_daily_sketches(spark, folder):
    expected = query_exact_results(
        folder,
        f"""SELECT grain, date_trunc(grain, __time)::DATE, location_code, list_sort(list(sales_turnover))
            FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM ({load_expected_sql("timed_events")}))
            WHERE transaction_type = 'SALE' AND sales_turnover IS NOT NULL GROUP BY ALL""",
        3,
    )
    assert_rank_error_within_one_percent(
        index_by_key(rows_of(summaries.approx_quantile_trend(spark, folder)), 3),
        expected,
    )


def assert_bins_match_distribution(bins: list[tuple], amounts: list[float]) -> None:
    bin_numbers, lower_bounds, upper_bounds, counts = zip(*bins, strict=True)
    assert bin_numbers == tuple(range(1, len(bins) + 1)) and len(bins) <= 50
    assert (*lower_bounds, amounts[-1]) == (amounts[0], *upper_bounds) and min(
        counts
    ) >= 0
    for bin_number, lower, upper, _ in bins:
        assert bisect_left(amounts, upper) - bisect_right(amounts, lower) <= max(
            1, 0.1 * len(amounts)
        )
        assert abs(sum(counts[:bin_number]) - bisect_right(amounts, upper)) <= max(
            1, 0.02 * len(amounts)
        )


def test_histogram_bins_match_amount_distribution(spark, folder):
    expected = query_exact_results(
        folder,
        f"""SELECT transaction_type, list_sort(list(amount))
            FROM (SELECT *, if(transaction_type LIKE 'SALE%', sales_turnover, purchase_turnover) AS amount
                  FROM ({load_expected_sql("timed_events")}))
            WHERE transaction_type SIMILAR TO '(SALE|PURCHASE)(_RETURN)?' AND amount IS NOT NULL GROUP BY ALL""",
        1,
    )
    bins = rows_of(summaries.adaptive_amount_histogram(spark, folder))
    assert {row[:1] for row in bins} == expected.keys()
    for key, (amounts,) in expected.items():
        assert_bins_match_distribution(
            [row[1:] for row in bins if row[:1] == key], amounts
        )


def test_equal_depth_histogram_handles_small_groups(spark):
    amounts_df = (
        spark.range(1, 130)
        .selectExpr("id", "explode(sequence(1, id)) AS n")
        .selectExpr("id", "double(n) AS x")
    )
    bins = rows_of(sketches.equal_depth_histogram(amounts_df, ["id"], "x", 50))
    for size in range(1, 130):
        assert_bins_match_distribution(
            [row[1:] for row in bins if row[0] == size], list(range(1, size + 1))
        )
