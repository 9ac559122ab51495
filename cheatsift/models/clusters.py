"""Unsupervised clustering of sessions by play style."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cheatsift.conventions import PLUGIN_LABEL, SEED, SESSION_KEY
from cheatsift.functions import vectors
from cheatsift.models.training_data import VECTOR, Examples, with_vector


def cluster_play_styles(examples: Examples, n_clusters: int = 8) -> DataFrame:
    """Return each session's k-means cluster, centroid distance, and the cluster's plugin share."""
    vectorized = with_vector(examples.rows)
    if examples.size:
        k_means = KMeans(k=n_clusters, predictionCol="cluster", seed=SEED)
        assignments = examples.fit(k_means).transform(vectorized)
    else:
        assignments = vectorized.withColumn("cluster", F.lit(0))

    # Recompute the centroids, as the fitted ones lag the final assignment by one iteration.
    cluster_stats = assignments.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(F.col(VECTOR))).alias("mean"),
        F.avg((F.col("label") == PLUGIN_LABEL).cast("double")).alias("plugin_share"),
    )
    distance = vectors.distance(F.col("features"), F.col("mean"))
    return assignments.join(F.broadcast(cluster_stats), "cluster").select(
        *SESSION_KEY, "label", "cluster", distance.alias("distance"), "plugin_share"
    )
