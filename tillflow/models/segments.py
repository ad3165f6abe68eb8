"""Behavioural customer segmentation, as an alternative to fixed value thresholds."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.analytics.sales import compute_rfm_metrics
from tillflow.models.regression import safe_log1p
from tillflow.rules import Rules
from tillflow.scratch import materialize


def behaviour_clusters(
    orders: DataFrame, rules: Rules, clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Return each customer's RFM metrics and a k-means `cluster` based on their standardised log values."""
    rfm_df = materialize(compute_rfm_metrics(orders, rules.as_of))
    if rfm_df.isEmpty():
        return rfm_df.withColumn("cluster", F.lit(0))
    log_features = F.array(*map(safe_log1p, ("recency_days", "frequency", "monetary")))
    features_df = rfm_df.withColumn("sizes", array_to_vector(log_features))
    features_df = (
        StandardScaler(withMean=True, inputCol="sizes", outputCol="features")
        .fit(features_df)
        .transform(features_df)
    )
    model = KMeans(
        k=clusters, seed=seed, maxIter=40, tol=0.005, predictionCol="cluster"
    ).fit(features_df)
    return model.transform(features_df).select(*rfm_df.columns, "cluster")
