"""Category suggestions from item descriptions using bag-of-words naive Bayes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.operators.joins import join_salted
from tallyflow.sources.scratch import materialize

# Pseudo-count added to each word, distributed across categories in proportion to their priors.
SMOOTHING = 30.0


def suggest_categories(items: DataFrame) -> DataFrame:
    """Predict a `suggested_code` and its `confidence` per `item_no` from `item_name` and the known `code` labels.

    The model is a table of word counts per category, so it is joined and never collected. Labelled
    items are scored leave-one-out, by subtracting their own words from the counts. An item is
    omitted if there are no other labelled items to train on. `items` is scanned several times.
    """
    words = items.select(
        "item_no",
        F.col("code").alias("own_code"),
        F.explode(_words("item_name")).alias("word"),
    )
    word_counts = (
        words.dropna(subset=["own_code"])
        .groupBy("word", F.col("own_code").alias("code"))
        .count()
    )
    category_sizes = materialize(
        items.dropna(subset=["code"]).groupBy("code").agg(F.count("*").alias("size"))
    )
    num_labelled = category_sizes.agg(F.sum("size")).first()[0] or 0

    # Among categories that share no words with an item, only the one with the highest prior can win.
    # Take the top two, since leaving the item out can change which one that is.
    top_codes = [
        row.code for row in category_sizes.orderBy(F.desc("size"), "code").take(2)
    ]
    fallback_candidates = items.select(
        "item_no",
        F.col("code").alias("own_code"),
        F.explode(F.lit(top_codes).cast("array<string>")).alias("code"),
        F.lit(0).alias("count"),
    )
    candidates = (
        join_salted(words, word_counts, "word")
        .drop("word")
        .unionByName(fallback_candidates)
        .join(category_sizes, "code")
    )

    own_count = F.col("code").eqNullSafe(F.col("own_code")).cast("int")
    prior = (F.col("size") - own_count) / (
        num_labelled - F.col("own_code").isNotNull().cast("int")
    )
    word_score = F.log1p(
        F.greatest(F.col("count") - own_count, F.lit(0)) / (SMOOTHING * F.col("prior"))
    )
    scores = (
        candidates.filter(F.col("size") > own_count)
        .withColumn("prior", prior)
        .groupBy("item_no", "code", "prior")
        .agg(F.round(F.log("prior") + F.sum(word_score), 9).alias("score"))
        .withColumn("best", F.max("score").over(Window.partitionBy("item_no")))
    )
    # Unscored categories have no matching words, so they contribute only their priors to the softmax denominator.
    unscored_mass = F.greatest(1 - F.sum("prior"), F.lit(0.0)) * F.exp(-F.max("best"))
    return scores.groupBy("item_no").agg(
        F.min(F.when(F.col("score") == F.col("best"), F.col("code"))).alias(
            "suggested_code"
        ),
        F.round(
            1 / (F.sum(F.exp(F.col("score") - F.col("best"))) + unscored_mass), 6
        ).alias("confidence"),
    )


def _words(text_col: str) -> Column:
    # Uppercase first to case-fold letters such as the sharp s (U+00DF), whose uppercase form is "SS".
    return F.array_distinct(
        F.regexp_extract_all(
            F.lower(F.upper(text_col)), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
        )
    )
