"""Cluster channels into segments with similar audiences using k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from trendmill.functions.aggregates import aliased_exprs
from trendmill.runtime import materialize
from trendmill.sources.tables import read_table

FEATURE_COLUMNS = {
    "log_views": "song_view_count",
    "log_likes": "song_like_count",
    "log_comments": "song_comment_count",
}


def channel_features(videos: DataFrame) -> DataFrame:
    """Return each channel's mean log views, likes and comments, over videos with all three."""
    has_valid_counts = " AND ".join(
        f"{column} >= 0" for column in FEATURE_COLUMNS.values()
    )
    return (
        videos.where(f"channel_id IS NOT NULL AND {has_valid_counts}")
        .groupBy("channel_id")
        .agg(
            *aliased_exprs(
                **{
                    name: f"avg(ln(1D + {column}))"
                    for name, column in FEATURE_COLUMNS.items()
                }
            )
        )
    )


def cluster_channels(
    spark: SparkSession, tables: str, num_segments: int = 5
) -> DataFrame:
    """Return each channel's features and ``segment``, a zero-based ID in no particular order."""
    features = materialize(
        channel_features(read_table(spark, tables, "silver_videos")), "channels"
    )
    # Spark's k-means fails with fewer than two distinct points.
    if not features.selectExpr(
        " OR ".join(f"min({name}) < max({name})" for name in FEATURE_COLUMNS)
    ).first()[0]:
        return features.selectExpr("*", "0 AS segment")
    vectors = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(features)
    model = KMeans(
        k=num_segments, seed=1, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(vectors)
    return model.transform(vectors).drop("features")
