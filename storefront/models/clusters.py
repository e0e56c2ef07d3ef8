"""Buyer segmentation using k-means on recency, frequency and spend (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from storefront.functions.numbers import to_dollars
from storefront.operators.buyers import recency_frequency_spend
from storefront.session import checkpoint_to_table
from storefront.sources.shop import open_shop

MAX_STARTS = 5
# Restart with a new seed if within-cluster variance exceeds this fraction of the total variance.
TARGET_COST_PER_POINT = 0.45


def cluster_buyers(orders: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each buyer a ``cluster`` using standardized recency, log order count and log spend."""
    buyers = checkpoint_to_table(
        recency_frequency_spend(orders).withColumn("spend", to_dollars("spend"))
    )
    features = [col("recency_days"), log("orders"), log1p(greatest("spend", lit(0.0)))]
    num_buyers, *stats = buyers.agg(
        count("*"), *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled = [
        (feature - mean) / std for feature, (mean, std) in zip(features, stats) if std
    ]
    if not scaled:
        return buyers.withColumn("cluster", lit(0))

    features_df = buyers.withColumn("features", array_to_vector(array(*scaled)))
    model = _fit_kmeans(
        features_df,
        num_clusters,
        good_cost=TARGET_COST_PER_POINT * num_buyers * len(scaled),
    )
    return model.transform(features_df).drop("features")


def _fit_kmeans(
    features_df: DataFrame, num_clusters: int, good_cost: float
) -> KMeansModel:
    models = []
    for seed in range(MAX_STARTS):
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster"
        )
        models.append(kmeans.fit(features_df))
        if models[-1].summary.trainingCost <= good_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def run_buyer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into four segments with k-means."""
    return cluster_buyers(open_shop(spark, data_dir).orders)
