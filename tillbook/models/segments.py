"""Customer segmentation using k-means on recency, purchase count and spend (RFM)."""

import sys

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.buyers import buyer_activity
from tillbook.operators.frames import money_as_doubles

NUM_SEGMENTS = 5
_RFM_COLUMNS = ("recency_days", "purchase_count", "customer_total")


def segment_customers(
    sales: DataFrame, k: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return ``buyer_activity`` with a ``segment`` from 1 to ``k``, numbered by ascending mean spend.

    Features are log-transformed and standardised so that neither their scales nor a few very large
    accounts dominate the clustering. Fewer than ``k`` distinct feature vectors yield fewer segments.
    """
    activity = money_as_doubles(buyer_activity(sales))
    # Clamp totals that overflow a double, because k-means cannot handle infinite values.
    log_cols = [
        F.log1p(F.least(F.col(name).cast("double"), F.lit(sys.float_info.max)))
        for name in _RFM_COLUMNS
    ]
    stats = activity.agg(*map(_mean_and_stddev, log_cols)).first()
    if not any(stddev for _, stddev in stats):
        # All features are constant, and Spark's k-means needs at least two distinct points.
        return activity.withColumn("segment", F.lit(1))

    z_scores = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_cols, stats)
    ]
    features_df = activity.withColumn("features", array_to_vector(F.array(*z_scores)))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.001, predictionCol="cluster").fit(
        features_df
    )
    clustered = model.transform(features_df)

    mean_spend = dict(clustered.groupBy("cluster").agg(F.avg("customer_total")).take(k))
    clusters_by_spend = sorted(
        mean_spend, key=lambda cluster: (mean_spend[cluster], cluster)
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("cluster")).cast("int")
    return clustered.select(*activity.columns, segment.alias("segment"))


def _mean_and_stddev(value: Column) -> Column:
    """Aggregate to a (mean, stddev) struct. A constant gets a null stddev, as rounding error could make it nonzero."""
    return F.struct(
        F.avg(value), F.when(F.min(value) < F.max(value), F.stddev_pop(value))
    )
