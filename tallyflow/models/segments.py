"""Segmentation by k-means clustering on log-transformed, standardised features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.functions.money import ZERO_TOLERANCE


def segment(
    df: DataFrame, feature_cols: Sequence[str], num_segments: int, seed: int = 1
) -> DataFrame:
    """Add each row's one-based `segment` and its `distance` from that segment's centroid.

    Features such as sales are heavily skewed, so each is floored at 0, transformed with log1p and
    scaled to zero mean and unit variance. Segments are numbered in ascending order of the last
    feature. `df` is scanned several times and should be materialized first.
    """
    log_features = [F.log1p(F.greatest(F.col(name), F.lit(0))) for name in feature_cols]
    moments = df.agg(
        *[F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features]
    ).first()
    scaled = [
        (value - mean) / stddev if stddev and stddev > ZERO_TOLERANCE else F.lit(0.0)
        for value, (mean, stddev) in zip(log_features, moments, strict=True)
    ]
    points = df.withColumn("point", F.array(*scaled)).withColumn(
        "features", array_to_vector("point")
    )
    # K-means fails if k exceeds the number of distinct points.
    num_clusters = points.select("point").distinct().limit(num_segments).count()
    if num_clusters < 2:
        return df.withColumns({"segment": F.lit(1), "distance": F.lit(0.0)})
    clustered = (
        KMeans(k=num_clusters, seed=seed, tol=0.01, predictionCol="cluster")
        .fit(points)
        .transform(points)
    )

    axes = range(len(feature_cols))
    by_last_feature = Window.partitionBy(F.lit(0)).orderBy(F.reverse("centre"))
    centroids = (
        clustered.groupBy("cluster")
        .agg(F.array(*[F.avg(F.col("point")[axis]) for axis in axes]).alias("centre"))
        .withColumn("segment", F.row_number().over(by_last_feature))
    )
    distance = F.sqrt(
        sum((F.col("point")[axis] - F.col("centre")[axis]) ** 2 for axis in axes)
    )
    # There is only one centroid per segment, so broadcasting is always safe.
    return clustered.join(F.broadcast(centroids), "cluster").select(
        *df.columns, "segment", distance.alias("distance")
    )
