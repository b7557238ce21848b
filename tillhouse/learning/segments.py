"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.sales import Sales
from tillhouse.defaults import REPORT_DAY
from tillhouse.functions.money import total
from tillhouse.scratch import materialize

_FEATURE_COLUMNS = ("recency_days", "orders", "amount")


def customer_segments(
    spark: SparkSession,
    folder: str,
    today: date = REPORT_DAY,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return the RFM features and k-means ``segment`` of each customer with an order on or before ``today``.

    Features are log-transformed to limit the effect of a few very large accounts, and standardised for equal weight.
    """
    rfm_df = materialize(
        Sales.open(spark, folder)
        .orders()
        .filter(
            f"customer_id IS NOT NULL AND order_date < TIMESTAMP_NTZ '{today + timedelta(days=1)}'"
        )
        .groupBy("customer_id")
        .agg(
            F.expr(f"datediff(DATE '{today}', date(max(order_date))) AS recency_days"),
            F.expr("count(*) AS orders"),
            total("amount").alias("amount"),
        )
    )
    # With fewer than two distinct feature vectors there is nothing to cluster, and Spark's k-means would fail.
    if not any(
        rfm_df.agg(
            *(F.min(feature) < F.max(feature) for feature in _FEATURE_COLUMNS)
        ).first()
    ):
        return rfm_df.withColumn("segment", F.lit(0))
    log_df = rfm_df.withColumn(
        "logged", array_to_vector(F.array(*map(F.log1p, _FEATURE_COLUMNS)))
    )
    scaled_df = (
        StandardScaler(inputCol="logged", outputCol="features", withMean=True)
        .fit(log_df)
        .transform(log_df)
    )
    model = KMeans(
        k=segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(scaled_df)
    return model.transform(scaled_df).select(*rfm_df.columns, "segment")
