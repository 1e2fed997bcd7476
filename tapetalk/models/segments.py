"""Cluster symbols into segments by trade count, price range and post count."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapetalk.functions.numbers import validate_count
from tapetalk.functions.statistics import is_non_constant
from tapetalk.sources.scratch import materialize

SEGMENT_FEATURES = ("activity", "price_range", "attention")

_MAX_ATTEMPTS = 10


def compute_symbol_features(trades: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute the log-scaled trade count, price range and post count for each traded symbol."""
    trade_features = trades.groupBy("symbol").agg(
        F.expr("ln(count(*)) AS activity"),
        F.expr("ln(max(price) / min(price)) AS price_range"),
    )
    post_features = posts.groupBy(F.upper("symbol").alias("symbol")).agg(
        F.expr("log1p(count(*)) AS attention")
    )
    return trade_features.join(post_features, "symbol", "left").fillna(
        0.0, ["attention"]
    )


def segment_symbols(
    trades: DataFrame, posts: DataFrame, segments: int = 5
) -> DataFrame:
    """Return each symbol's features and `segment`, assigned by k-means on standardised features.

    No segment is empty. Fewer than `segments` are returned only if there are fewer distinct points.
    """
    validate_count(segments, "segments", minimum=2)
    symbol_features = materialize(compute_symbol_features(trades, posts))
    feature_stats = symbol_features.agg(
        *(
            F.array(F.avg(name), F.when(is_non_constant(name), F.stddev_pop(name)))
            for name in SEGMENT_FEATURES
        )
    ).first()
    standardised = (
        F.lit(0.0) if stddev is None else (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(SEGMENT_FEATURES, feature_stats)
    )
    points = symbol_features.withColumn("point", F.array(*standardised))

    distinct_points = points.select("point").distinct().limit(segments + 1).collect()
    if len(distinct_points) <= segments:
        centroids = F.lit(sorted(row.point for row in distinct_points)).cast(
            "array<array<double>>"
        )
        segment = F.array_position(centroids, F.col("point")) - 1
        return points.select(
            "symbol", *SEGMENT_FEATURES, segment.cast("int").alias("segment")
        )

    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=segments, seed=seed, maxIter=200, tol=1e-3, predictionCol="segment"
        ).fit(vectors)
        if all(model.summary.clusterSizes):
            return model.transform(vectors).select(
                "symbol", *SEGMENT_FEATURES, "segment"
            )
    raise RuntimeError(
        f"k-means left a segment empty in each of {_MAX_ATTEMPTS} attempts"
    )
