"""Learner segmentation by video, answer submission and forum activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode

from coursepulse.functions.fields import PLAY_EVENT
from coursepulse.operators.reuse import checkpoint
from coursepulse.sinks.warehouse import Warehouse
from coursepulse.sources.tables import read_stored_events

SHARE_FEATURES = {
    "play_share": PLAY_EVENT,
    "answer_share": "submit_answer",
    "forum_share": "read_forum",
}

Centroid = list[float]


def fit_centroids(features: DataFrame, segments: int, attempts: int) -> list[Centroid]:
    """Return the centroids of the lowest-cost k-means run, sorted to keep segment IDs stable."""
    vectors = VectorAssembler(
        inputCols=list(SHARE_FEATURES), outputCol="features"
    ).transform(features)
    models = (
        KMeans(k=segments, seed=seed, maxIter=100).fit(vectors)
        for seed in range(attempts)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def nearest_segment(centroids: list[Centroid]) -> Column:
    """Return the index of the centroid nearest to a row's features; ties go to the lowest index."""
    squared_distances = ", ".join(
        " + ".join(
            f"pow({feature} - {value!r}d, 2)"
            for feature, value in zip(SHARE_FEATURES, centroid)
        )
        for centroid in centroids
    )
    return expr(
        f"int(array_position(array({squared_distances}), array_min(array({squared_distances})))) - 1"
    )


def learner_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    segments: int = 4,
    attempts: int = 3,
) -> DataFrame:
    """Cluster users by their proportions of video play, answer submission and forum read events.

    Writes the centroids to the ``segment_centres`` table.
    """
    feature_exprs = (
        expr(f"avg(int(event_type <=> '{event_type}')) {name}")
        for name, event_type in SHARE_FEATURES.items()
    )
    features = checkpoint(
        read_stored_events(spark, data_dir).groupBy("user_id").agg(*feature_exprs)
    )
    centroids = (
        [[0.0] * len(SHARE_FEATURES)]
        if features.isEmpty()
        else fit_centroids(features, segments, attempts)
    )
    indexed_centroids = spark.range(0, 1, numPartitions=1).select(
        posexplode(lit(centroids)).alias("segment", "centre")
    )
    coordinates = (
        col("centre")[axis].alias(name) for axis, name in enumerate(SHARE_FEATURES)
    )
    Warehouse(spark, output_dir).replace(
        "segment_centres", indexed_centroids.select("segment", *coordinates)
    )
    return features.withColumn("segment", nearest_segment(centroids))
