"""Test model accuracy on held-out data and invariants that must hold for any input."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyflow.functions.utc import to_datetime
from tallyflow.models.categories import suggest_categories
from tallyflow.models.cross_sell import SMOOTHING, lookup_ranked_items
from tallyflow.models.forecast import forecast_daily
from tallyflow.plans.estimates import predictions
from tallyflow.plans.expected import load_expected_sql
from tallyflow.schemas import CATEGORY, TIME
from tests.awkward import generate_edge_case_tables
from tests.builders import make_df, make_rollup_row, write_landing
from tests.comparison import query_duckdb, assert_same_rows, to_tuples, rows_of


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def purchases(folder: str) -> tuple[dict, dict]:
    """Return each customer's purchased items for two periods: before 2024-10-01 and from that date onward."""
    query = f"""SELECT DISTINCT day >= '2024-10-01', customer_no, item_no FROM ({load_expected_sql("stored_rows")})
                    WHERE transaction_type = 'SALE' AND customer_no IS NOT NULL AND item_no IS NOT NULL"""
    periods = (defaultdict(set), defaultdict(set))
    for is_holdout, customer, item in to_tuples(query_duckdb(folder, query)):
        periods[is_holdout][customer].add(item)
    return periods


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        (predictions.daily_sales_forecast, "2024-11-01", ["actual"]),
        (predictions.customer_lapse_risk, "2024-10-01", ["lapsed"]),
        (predictions.cross_sell_suggestions, "2024-10-01", []),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, tmp_path, job, cutoff, outcome
):
    rows = generate_edge_case_tables(seed=8)["turnover_store"]
    full_dir = write_landing(tmp_path / "whole", turnover_store=rows)
    train_dir = write_landing(
        tmp_path / "past",
        turnover_store=[row for row in rows if row[TIME] < to_datetime(cutoff)],
    )
    predicted = rows_of(job(spark, full_dir).drop(*outcome))
    assert predicted and all(value is not None for row in predicted for value in row)
    assert_same_rows(predicted, rows_of(job(spark, train_dir).drop(*outcome)))


def test_forecast_beats_location_mean_baseline(spark, large_sample):
    query = f"""SELECT location_code, avg(sales) FROM ({load_expected_sql("daily_location_sales")})
                    WHERE day < '2024-11-01' GROUP BY ALL"""
    means = dict(to_tuples(query_duckdb(large_sample, query)))
    daily = to_pandas(predictions.daily_sales_forecast(spark, large_sample))
    assert set(daily.groupby("location_code").day.nunique()) == {61}
    assert daily.forecast.between(daily.lower_bound, daily.upper_bound).all()
    assert (daily.forecast - daily.actual).abs().sum() < (
        daily.location_code.map(means) - daily.actual
    ).abs().sum()
    assert (
        0.7 < daily.actual.between(daily.lower_bound, daily.upper_bound).mean() < 0.93
    )


def run_december_forecast(spark, history_days: int, amount_fn) -> tuple:
    """Return the forecast and its bounds for 2024-12-10 from a synthetic series ending in October."""
    start = date(2024, 11, 1)
    days = [start - timedelta(days=lag) for lag in range(1, history_days + 1)]
    daily = make_df(
        spark,
        [("L1", day, amount_fn(day)) for day in days],
        "key string, day date, amount double",
    )
    return rows_of(forecast_daily(daily, "key", "amount", start, 40))[-1][2:]


def test_forecast_is_stable_with_one_extra_day_of_history(spark):
    def sales_with_december_peak(day: date) -> float:
        return 180.0 if day.month == 12 else 100.0

    shorter, longer = (
        run_december_forecast(spark, days, sales_with_december_peak)
        for days in (363, 364)
    )
    assert shorter[0] == pytest.approx(longer[0], rel=0.01) and longer[0] > 130


def test_residuals_older_than_one_year_widen_prediction_interval(spark):
    def sales_with_old_spikes(day: date) -> float:
        return (
            100.0
            if day >= date(2023, 11, 1)
            else 1_000.0 * (day.weekday() == 1) + 100.0
        )

    forecast, lower, upper = run_december_forecast(spark, 1_500, sales_with_old_spikes)
    assert upper > forecast + 100


def test_lapse_model_training_periods_are_configurable(spark, sample):
    risks = predictions.customer_lapse_risk(spark, sample, training_periods=0)
    assert rows_of(risks.select("risk").distinct()) == [(0.5,)]


def test_top_ranked_item_lookups_are_spread_across_partitions(spark, as_if_large):
    customer_ranks = spark.range(8_000).selectExpr(
        "string(id) AS customer_no", "'all' AS shelf", "0L AS rank"
    )
    result = lookup_ranked_items(
        customer_ranks, spark.range(50).selectExpr("'all' AS shelf", "id AS rank"), 10
    )
    partition_sizes = [
        size for _, size in rows_of(result.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 4_000


def test_lapsed_customers_have_higher_risk_scores(spark, large_sample):
    customers = to_pandas(predictions.customer_lapse_risk(spark, large_sample))
    query = f"""SELECT customer_no, NOT bool_or(quarter = '2024-10-01') FROM ({load_expected_sql("stored_rows")})
                    WHERE transaction_type = 'SALE' AND customer_no IS NOT NULL
                    GROUP BY customer_no HAVING min(day) < '2024-10-01'"""
    expected_labels = to_tuples(query_duckdb(large_sample, query))
    assert_same_rows(
        zip(customers.customer_no, customers.lapsed, strict=True), expected_labels
    )
    lapsed, retained = (
        customers.risk[mask].to_numpy()
        for mask in (customers.lapsed, ~customers.lapsed)
    )
    assert customers.risk.between(0, 1).all()
    assert (np.sign(lapsed[:, None] - retained).mean() + 1) / 2 >= 0.75


@pytest.mark.parametrize("tables", ["awkward", "sample", "large_sample"])
def test_segments_have_low_within_cluster_variance(spark, request, tables):
    customers = to_pandas(
        predictions.customer_segments(spark, request.getfixturevalue(tables))
    )
    log_features = np.log1p(
        customers[["recency_days", "invoices", "net_sales"]].clip(lower=0)
    )
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    distances = np.linalg.norm(
        scaled - scaled.groupby(customers.segment).transform("mean"), axis=1
    )
    assert set(customers.segment) == {1, 2, 3, 4, 5}
    assert customers.distance.to_numpy() == pytest.approx(distances, abs=1e-9)
    assert (distances**2).sum() <= 0.35 * (scaled.to_numpy() ** 2).sum()


def test_models_handle_single_sale(spark, tmp_path):
    folder = write_landing(
        tmp_path,
        turnover_store=[
            make_rollup_row(customer_no="C1", item_no="I1", location_code="L1")
        ],
    )
    assert rows_of(predictions.customer_segments(spark, folder)) == [
        ("C1", 0, 0, 1.0, 1, 0.0)
    ]
    assert rows_of(predictions.customer_lapse_risk(spark, folder)) == [
        ("C1", True, 0.75)
    ]
    assert rows_of(predictions.cross_sell_suggestions(spark, folder)) == []


def test_identical_customers_share_segment_even_if_other_segments_are_empty(
    spark, tmp_path
):
    rows = [
        make_rollup_row(sales=sales, customer_no=customer)
        for customer, sales in (("A", 9.0), ("B", 1.0), ("C", 9.0))
    ]
    segments = predictions.customer_segments(
        spark, write_landing(tmp_path, turnover_store=rows)
    )
    assert rows_of(segments.select("customer_no", "segment")) == [
        ("A", 2),
        ("B", 1),
        ("C", 2),
    ]


def test_category_suggestions_match_most_known_labels(spark, large_sample):
    items = to_pandas(predictions.item_category_suggestion(spark, large_sample))
    labelled = items[items.category_code != "UNKNOWN"]
    assert items.item_no.is_unique and items.confidence.between(0, 1).all()
    assert set(items.suggested_code) <= set(labelled.category_code)
    assert (labelled.suggested_code == labelled.category_code).mean() >= 0.5


def test_category_suggestions_use_leave_one_out_scoring(spark):
    schema = "item_no string, item_name string, code string"
    train_rows = [
        (f"{word}{n}", f"{word} {n}", code)
        for word, code in (("saw", "K1"), ("pipe", "K2"))
        for n in range(20)
    ]
    test_rows = [
        ("alone", "unique thing", "K3"),
        ("misfiled", "saw", "K2"),
        ("new", "  PIPE ", None),
        ("mute", "", None),
    ]
    suggested = dict(
        rows_of(
            suggest_categories(make_df(spark, train_rows + test_rows, schema)).drop(
                "confidence"
            )
        )
    )
    assert [suggested[item] for item, _, _ in test_rows] == ["K2", "K1", "K2", "K2"]
    assert rows_of(suggest_categories(make_df(spark, test_rows[::2], schema))) == [
        ("new", "K3", 1.0)
    ]


def test_cross_sell_hit_rate_beats_best_seller_baseline(spark, large_sample):
    train, holdout = purchases(large_sample)
    buyer_counts = Counter(item for items in train.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    suggested = (
        to_pandas(predictions.cross_sell_suggestions(spark, large_sample))
        .groupby("customer_no")
        .item_no
    )
    hits = sum(not holdout[customer].isdisjoint(items) for customer, items in suggested)
    baseline_hits = sum(
        not holdout[customer].isdisjoint(
            islice((item for item in best_sellers if item not in purchased), 10)
        )
        for customer, purchased in train.items()
    )
    assert suggested.nunique().to_dict() == dict.fromkeys(train, 10)
    assert hits > baseline_hits


def test_cross_sell_scores_match_brute_force_ranking(spark, sample):
    train, _ = purchases(sample)
    query = f"""SELECT item_no, last({CATEGORY} ORDER BY __time, {CATEGORY}) FROM ({load_expected_sql("stored_rows")})
                    WHERE transaction_type = 'SALE' AND customer_no IS NOT NULL AND day < '2024-10-01'
                      AND {CATEGORY} <> 'UNKNOWN' GROUP BY ALL"""
    get_category = dict(to_tuples(query_duckdb(sample, query))).get
    buyer_counts = Counter(item for items in train.values() for item in items)
    category_totals = Counter(map(get_category, buyer_counts.elements()))
    total_purchases = buyer_counts.total()
    expected = []
    for customer, purchased in train.items():
        category_counts = Counter(map(get_category, purchased))
        weights = [
            count
            * (
                category_counts[get_category(item)]
                / category_totals[get_category(item)]
                + SMOOTHING / total_purchases
            )
            for item, count in buyer_counts.items()
            if item not in purchased
        ]
        top_weights = enumerate(sorted(weights, reverse=True)[:10], start=1)
        expected += [
            (customer, rank, weight / (len(purchased) + SMOOTHING))
            for rank, weight in top_weights
        ]

    suggested = rows_of(predictions.cross_sell_suggestions(spark, sample))
    assert not any(item in train[customer] for customer, _, item, _ in suggested)
    assert_same_rows(
        [(customer, rank, score) for customer, rank, _, score in suggested], expected
    )
