"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.rollups import buyers

_MEASURES = ("recency_days", "visits", "revenue")


def customer_segments(
    sales: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return recency, visits, revenue and a k-means `segment` for each customer with sales.

    The measures are heavy-tailed and in different units, so they are log-transformed and standardized.
    Segments are numbered by ascending revenue to keep their meaning stable across runs.
    """
    customers = buyers(sales)
    log_cols = {
        f"log_{name}": F.expr(f"log1p(greatest(double({name}), 0))")
        for name in _MEASURES
    }
    moments = customers.agg(
        *[F.array(F.avg(col), F.stddev_pop(col)) for col in log_cols.values()]
    ).first()
    if not any(stddev for _, stddev in moments):
        return customers.withColumn("segment", F.lit(0))

    scaled = {
        name: (log_cols[name] - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(log_cols, moments)
    }
    features_df = VectorAssembler(
        inputCols=list(scaled), outputCol="features"
    ).transform(customers.withColumns(scaled))
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(features_df)
    centroid_revenue = [center[-1] for center in model.clusterCenters()]
    clusters_by_revenue = sorted(
        range(len(centroid_revenue)), key=centroid_revenue.__getitem__
    )
    segment = (
        F.array_position(F.lit(clusters_by_revenue), F.col("prediction")) - 1
    ).cast("int")
    return model.transform(features_df).select(
        *customers.columns, segment.alias("segment")
    )
