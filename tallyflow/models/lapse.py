"""Churn prediction: the probability that a customer makes no purchase in the coming months."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.utc import utc_day
from tallyflow.sources.scratch import materialize

TRAINING_PERIODS = 3
_LOOKBACK_DAYS = (30, 90, 180, 365)


def predict_churn_risk(
    sales: DataFrame,
    as_of: date,
    months: int = 3,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Predict the `risk` of no purchase in the next `months` months for each customer with a sale before `as_of`.

    Fits a logistic regression on customer snapshots taken at the start of each of the last `training_periods`
    periods, so all training labels are known by `as_of`. Features cover a customer's full history up to the
    snapshot. Sales on or after `as_of` are used only to populate `lapsed`, the actual outcome.
    """
    examples = materialize(_build_examples(sales, as_of, months, training_periods))
    examples = examples.withColumn("features", array_to_vector("features"))
    current_df = examples.filter(F.col("periods_back") == 0)
    training_df = examples.filter(F.col("periods_back") > 0).withColumn(
        "label", F.col("lapsed").cast("double")
    )

    num_examples, num_churned = training_df.agg(
        F.count("*"), F.count_if("lapsed")
    ).first()
    if num_churned in (0, num_examples):
        # The training set is empty or has a single class, so fall back to the smoothed base rate.
        scored = current_df.withColumn(
            "risk", F.lit((num_churned + 1) / (num_examples + 2))
        )
    else:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-4, predictionCol="risk"
        )
        scored = regression.fit(training_df).transform(current_df)
    return scored.select("customer_no", "lapsed", F.round("risk", 8).alias("risk"))


def _build_examples(
    sales: DataFrame, as_of: date, months: int, num_periods: int
) -> DataFrame:
    """Build features and a churn label for each customer at `as_of` and at each earlier cutoff date."""
    cutoff = F.add_months(F.lit(as_of), -months * F.col("periods_back"))
    purchase_days = (
        sales.dropna(subset=["customer_no"])
        .select("customer_no", utc_day().alias("day"))
        .distinct()
        .withColumn("periods_back", F.explode(F.sequence(F.lit(0), F.lit(num_periods))))
        .withColumn("age", F.when(F.col("day") < cutoff, F.datediff(cutoff, "day")))
        .filter(F.col("day") < F.add_months(cutoff, months))
    )
    examples = purchase_days.groupBy("customer_no", "periods_back").agg(
        F.count("age").alias("buying_days"),
        _build_features().alias("features"),
        F.every(F.col("age").isNotNull()).alias("lapsed"),
    )
    return examples.filter(F.col("buying_days") > 0)


def _build_features() -> Column:
    """Aggregate the `age` of a customer's purchase days into log-scaled recency, tenure and frequency features."""
    recency = F.min("age")
    tenure = F.max("age")
    frequency = F.count("age")
    missed_purchases = recency * frequency / tenure
    recent_counts = [
        F.count_if(F.col("age") <= lookback) for lookback in _LOOKBACK_DAYS
    ]
    return F.array(
        *[
            F.log1p(value)
            for value in (recency, tenure, frequency, missed_purchases, *recent_counts)
        ]
    )
