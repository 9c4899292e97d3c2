"""K-means clustering with a fallback for data with fewer than two distinct points."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assign_clusters(points: DataFrame, name: str, **kmeans_params: object) -> DataFrame:
    """Cluster rows by their `features` vector and add the cluster id as column `name`.

    `kmeans_params` are passed to `KMeans`. Spark's k-means fails on fewer than two distinct points,
    so in that case every row is assigned to cluster 0.
    """
    features_hash = F.xxhash64("features")
    if not points.agg(F.min(features_hash) < F.max(features_hash)).first()[0]:
        return points.withColumn(name, F.lit(0))
    return (
        KMeans(predictionCol=name, seed=0, **kmeans_params)
        .fit(points)
        .transform(points)
    )
