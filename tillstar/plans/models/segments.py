"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.plans.reports.customers import customer_totals
from tillstar.session import materialize

RFM_COLUMNS = ["recency_days", "orders", "gross_sales"]
MAX_ITERATIONS = 50
TOLERANCE = 0.01


def segment_customers(
    lines: DataFrame, as_of: date, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardised RFM features."""
    customers = materialize(customer_totals(lines, as_of))
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS]
    stats = customers.agg(
        *[F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in log_features]
    ).first()
    if not any(stddev for _, stddev in stats):
        return customers.withColumn("segment", F.lit(0))

    scaled = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, stats)
        if stddev
    ]
    features_df = customers.withColumn("features", array_to_vector(F.array(*scaled)))
    kmeans = KMeans(
        k=num_segments,
        predictionCol="segment",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        seed=seed,
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
