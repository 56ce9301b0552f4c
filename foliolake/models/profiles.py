"""Risk profiles: k-means clusters of holdings by mean weight and relative volatility."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    stddev_samp,
)

from foliolake.analytics.panel import read_weights
from foliolake.registry import query
from foliolake.schemas import HOLDING_KEY
from foliolake.sources.scratch import Scratch

_FEATURES = ["mean_weight", "relative_volatility"]


def compute_holding_features(weights: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute mean weight and relative volatility for non-constant holdings with ``min_days`` or more valid weights."""
    weight = col("weight")
    return (
        weights.filter((weight > 0) & (weight <= 100))
        .groupBy(*HOLDING_KEY)
        .agg(
            avg(weight).alias("mean_weight"),
            (stddev_samp(weight) / avg(weight)).alias("relative_volatility"),
            ((count("*") >= min_days) & (F.min(weight) < F.max(weight))).alias(
                "qualifies"
            ),
        )
        .filter("qualifies")
        .drop("qualifies")
    )


def cluster_risk_profiles(
    weights: DataFrame, scratch: Scratch, k: int = 4, n_init: int = 2
) -> DataFrame:
    """Run k-means on the standardised log features, keeping the lowest-cost model of ``n_init`` runs.

    Clusters are numbered from 0 in ascending order of centroid weight.
    """
    features_df = scratch.table(compute_holding_features(weights))
    log_features = [log(feature) for feature in _FEATURES]
    n_holdings, means, stddevs = features_df.agg(
        count("*"),
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
    ).first()
    if not n_holdings:
        return features_df.withColumn("cluster", lit(0))

    standardised = [
        (value - mean) / (stddev or 1.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]
    vectors_df = features_df.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    models = [
        KMeans(k=k, seed=seed, maxIter=50, tol=0.01, solver="row").fit(vectors_df)
        for seed in range(n_init)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    labels = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(vectors_df).select(
        *features_df.columns, labels[col("prediction")].alias("cluster")
    )


@query
def ticker_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the holdings into four risk profiles by mean weight and relative volatility."""
    return cluster_risk_profiles(read_weights(spark, data_dir), Scratch(spark))
