"""User segmentation by view, add-to-cart, favourite and purchase counts."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, lit, log1p

from tillstream.plans.shoppers.rules import BEHAVIOR_COUNTS, behavior_counts
from tillstream.sinks.tables import overwrite_table
from tillstream.sources.tables import load
from tillstream.workspace import materialize, materialize_with_metric, new_scratch_path

NUM_SEGMENTS = 4

# K-means can produce an empty cluster, in which case it is retried with a different seed.
NUM_INITIALIZATIONS = 10


def visitor_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Cluster users with k-means on their four log-transformed behaviour counts.

    Overwrites the `segments` table in `output` with each segment's centroid and size.
    """
    output = output or new_scratch_path(spark, "segments")
    events = load(spark, data_dir, "user_behavior", "user_id")
    users = materialize(
        events.groupBy("user_id").agg(*behavior_counts()), "behavior-counts"
    )
    features = array_to_vector(array(*map(log1p, BEHAVIOR_COUNTS))).alias("features")
    # Collapse users with identical counts into one weighted point for a much smaller training set.
    weighted = users.groupBy(*BEHAVIOR_COUNTS).count()
    points, num_points = materialize_with_metric(weighted, "points", count("*"))
    if min(num_points, num_segments) < 2:
        assignments = users.withColumn("segment", lit(0))
    else:
        model = _fit_kmeans(
            points.select(features, "count"), min(num_points, num_segments)
        )
        assignments = model.transform(users.select("*", features)).drop("features")
    centroids = assignments.groupBy("segment").agg(
        count("*").alias("users"),
        *[avg(log1p(name)).alias(f"log_{name}") for name in BEHAVIOR_COUNTS],
    )
    overwrite_table(centroids, f"{output}/segments")
    return assignments


def _fit_kmeans(points: DataFrame, k: int) -> KMeansModel:
    kmeans = KMeans(
        k=k, weightCol="count", predictionCol="segment", maxIter=50, tol=5e-3
    )
    for seed in range(NUM_INITIALIZATIONS):
        model = kmeans.setSeed(seed).fit(points)
        if all(model.summary.clusterSizes):
            break
    return model
