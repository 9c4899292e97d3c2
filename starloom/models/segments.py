"""Segment buyers by order recency, frequency and volume."""

from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.models.clustering import assign_clusters
from starloom.reports import views
from starloom.runtime.scratch import materialize
from starloom.sources.feeds import FeedRows

_FEATURE_COLUMNS = ("recency_days", "order_count", "line_count")
# Stop when no centroid moves by more than 0.01 standard deviations.
_CONVERGENCE_PARAMS = {"tol": 0.01, "maxIter": 40}


def buyer_segments(feeds: FeedRows, num_segments: int = 5) -> DataFrame:
    """Cluster buyers with k-means on the three log-transformed, standardised features.

    Recency is the number of days between a buyer's latest order and the latest order overall.
    Orders with a null date are excluded.
    """
    counts = (
        feeds["line_item_data_products"]
        .groupBy("order_id")
        .agg(F.count("*").alias("lines"))
    )
    activity = materialize(
        views.get_latest_orders(feeds, "user_id", "order_date")
        .dropna(subset="order_date")
        .join(counts, "order_id", "left")
        .groupBy("user_id")
        .agg(
            F.max("order_date").alias("last_day"),
            F.count("*").alias("order_count"),
            F.sum(F.zeroifnull("lines")).alias("line_count"),
        )
    )
    latest_date, buyer_count = activity.agg(
        F.max("last_day"), F.count("user_id")
    ).first()
    recency = F.datediff(F.lit(latest_date).cast("date"), "last_day")
    buyers = activity.dropna(subset="user_id").withColumn("recency_days", recency)
    if buyer_count == 0:
        return buyers.select("user_id", *_FEATURE_COLUMNS, F.lit(0).alias("segment"))

    vectors = buyers.withColumn(
        "point", array_to_vector(F.array(*map(F.log1p, _FEATURE_COLUMNS)))
    )
    scaler = StandardScaler(withMean=True, inputCol="point", outputCol="features").fit(
        vectors
    )
    clustered = assign_clusters(
        scaler.transform(vectors), "segment", k=num_segments, **_CONVERGENCE_PARAMS
    )
    return clustered.select("user_id", *_FEATURE_COLUMNS, "segment")
