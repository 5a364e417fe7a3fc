"""Daily forecasts: each series' recent level times weekly and yearly seasonal factors shared by all series."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.money import coalesce_zero, ratio
from tallyflow.operators.charts import fill_calendar
from tallyflow.sources.scratch import materialize

# Half-life of the exponentially decaying weights used to estimate a series' level.
HALF_LIFE_DAYS = 120
# Strength of the prior, in days, that shrinks each monthly factor toward 1.
PRIOR_DAYS = 3
_YEAR_DAYS = 364
# F.percentile requires integer frequencies, so weights are scaled by this factor.
_WEIGHT_SCALE = 1_000_000


def forecast_daily(
    daily_df: DataFrame,
    key_col: str,
    amount_col: str,
    start: date,
    horizon_days: int,
    coverage: float = 0.8,
) -> DataFrame:
    """Return `forecast`, `lower_bound` and `upper_bound` per `key_col` for `horizon_days` days from `start`.

    The model is fitted only on days before `start`, with missing days zero-filled. Individual series are too
    noisy, so seasonality is estimated from their sum. The prediction interval spans the central `coverage`
    fraction of the series' residuals for that weekday, using the same decay weights as the level.
    """
    past_df = daily_df.filter(F.col("day") < start)
    history = materialize(
        fill_calendar(past_df, [key_col], amount_col, start - timedelta(days=1))
    )
    seasonality = _seasonal_factor(
        history.groupBy("day", "day_no").agg(F.sum(amount_col).alias("amount"))
    )

    age = F.datediff(F.lit(start), "day")
    weight = F.pow(F.lit(0.5), age / HALF_LIFE_DAYS)
    levels = history.groupBy(key_col).agg(
        coalesce_zero(
            ratio(F.sum(weight * F.col(amount_col)), F.sum(weight * seasonality))
        ).alias("level")
    )
    forecast = F.col("level") * seasonality + 0.0
    quantiles = [(1 - coverage) / 2, (1 + coverage) / 2]
    interval = F.percentile(
        F.col(amount_col) - forecast, quantiles, F.ceil(weight * _WEIGHT_SCALE)
    )
    error_bounds = (
        history.join(levels, key_col)
        .groupBy(key_col, F.weekday("day").alias("weekday"))
        .agg(interval.alias("errors"))
    )
    return (
        levels.dropna(subset=[key_col])
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))))
        .withColumn("day", F.date_add(F.lit(start), "ahead"))
        .withColumn("weekday", F.weekday("day"))
        .join(error_bounds, [key_col, "weekday"], "left")
        .select(
            key_col,
            "day",
            forecast.alias("forecast"),
            (forecast + F.least(F.col("errors")[0], F.lit(0.0))).alias("lower_bound"),
            (forecast + F.greatest(F.col("errors")[1], F.lit(0.0))).alias(
                "upper_bound"
            ),
        )
    )


def _seasonal_factor(daily_totals: DataFrame) -> Column:
    """Return the multiplicative seasonal factor for `day`, combining weekday and month effects.

    Amounts are detrended with a centred one-year moving average. A day counts less against the monthly prior
    when its window is incomplete, so a short history gives monthly factors close to 1. `daily_totals` must
    have one row per day.
    """
    year_window = (
        Window.partitionBy(F.lit(0))
        .orderBy("day_no")
        .rowsBetween(-_YEAR_DAYS // 2, _YEAR_DAYS // 2 - 1)
    )
    cycles = {"weekday": F.weekday("day"), "month": F.month("day") - 1}
    positions = [
        F.struct(F.lit(name).alias("cycle"), position.alias("place"))
        for name, position in cycles.items()
    ]
    seasonal_stats = (
        daily_totals.withColumn("usual", F.avg("amount").over(year_window))
        .withColumn("known", F.count("*").over(year_window) / _YEAR_DAYS)
        .select("amount", "usual", "known", F.inline(F.array(*positions)))
        .groupBy("cycle", "place")
        .agg(
            ratio(F.sum("amount"), F.sum("usual")).alias("factor"),
            F.sum(F.col("known") ** 2).alias("evidence"),
        )
        .dropna()
        .collect()
    )

    def estimate_factor(cycle: str, prior_days: float) -> Column:
        rows = [row for row in seasonal_stats if row.cycle == cycle]
        factors = {
            row.place: 1 + (row.factor - 1) * row.evidence / (row.evidence + prior_days)
            for row in rows
        }
        return F.lit([factors.get(position, 1.0) for position in range(12)])[
            cycles[cycle]
        ]

    return estimate_factor("weekday", 0) * estimate_factor("month", PRIOR_DAYS)
