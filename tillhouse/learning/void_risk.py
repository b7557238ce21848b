"""Prediction of the probability that a new order will be voided.

Customer and employee IDs have too high a cardinality for one-hot encoding. Each feature is instead target-encoded as
the void rate of earlier orders with the same value, and a logistic regression weights the encoded features.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import PREDICT_FROM
from tillhouse.functions.text import trim_lower_ascii
from tillhouse.model import ORDERS, STORES
from tillhouse.operators.joins import enable_skew_split
from tillhouse.scratch import materialize
from tillhouse.sources import open_source

FEATURE_COLUMNS = ("store_type", "store_id", "hour", "employee_id", "customer_id")
_NUM_FOLDS = 5
# Pseudo-count used to smooth each void rate towards the overall rate.
_PRIOR_ORDERS = 20


def order_void_risk(
    spark: SparkSession, folder: str, score_from: date = PREDICT_FROM
) -> DataFrame:
    """Train on orders before ``score_from`` and return ``voided`` and predicted ``risk`` for orders from then on."""
    source = open_source(spark, folder)
    store_types = source.rows(STORES).select(
        "store_id", trim_lower_ascii("store_type").alias("store_type")
    )
    orders = (
        source.rows(ORDERS)
        .filter("order_date IS NOT NULL")
        .join(enable_skew_split(store_types, "store_id"), "store_id", "left")
        .withColumn("hour", F.hour("order_date"))
        .selectExpr(
            "order_id",
            "order_status <=> 'Voided' AS voided",
            f"order_date < TIMESTAMP_NTZ '{score_from}' AS training",
            *FEATURE_COLUMNS,
        )
    )
    return score_orders(materialize(orders))


def score_orders(orders: DataFrame) -> DataFrame:
    """Predict ``risk`` for each order not flagged as ``training``, without using its own label."""
    train_count, voided_count = orders.agg(
        F.count_if("training"), F.expr("count_if(training AND voided)")
    ).first()
    base_rate = (voided_count + 1) / (train_count + 2)
    if voided_count in (0, train_count):
        return orders.filter("NOT training").select(
            "order_id", "voided", F.lit(base_rate).alias("risk")
        )

    orders = orders.withColumn(
        "fold", F.expr(f"IF(training, pmod(hash(order_id), {_NUM_FOLDS}), NULL)")
    )
    encoded_df = orders
    for feature in FEATURE_COLUMNS:
        encoded_df = _with_log_odds(
            encoded_df, orders.filter("training"), feature, base_rate
        )
    log_odds_cols = [f"log_odds_{feature}" for feature in FEATURE_COLUMNS]
    encoded_df = materialize(
        encoded_df.select("order_id", "voided", "training", *log_odds_cols)
    )
    train_df = encoded_df.filter("training").select(
        array_to_vector(F.array(*log_odds_cols)).alias("features"),
        F.expr("int(voided) AS label"),
    )
    model = LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-5).fit(train_df)
    margin = sum(
        (F.col(name) * float(w) for name, w in zip(log_odds_cols, model.coefficients)),
        model.intercept,
    )
    return encoded_df.filter("NOT training").select(
        "order_id", "voided", (1 / (1 + F.exp(-margin))).alias("risk")
    )


def _with_log_odds(
    orders: DataFrame, train_df: DataFrame, feature: str, base_rate: float
) -> DataFrame:
    """Add an out-of-fold target encoding of ``feature``: the smoothed log odds of voiding in the training orders.

    Excluding the order's own fold prevents target leakage, which would overstate the predictive power of rare values.
    """

    def count_by_fold(condition: str) -> str:
        return f"array({', '.join(f'count_if({condition} AND fold = {fold})' for fold in range(_NUM_FOLDS))})"

    counts = train_df.groupBy(F.expr(f"{feature} AS value")).agg(
        F.expr("count(*) AS all_seen"),
        F.expr("count_if(voided) AS all_voided"),
        F.expr(f"{count_by_fold('true')} AS fold_seen"),
        F.expr(f"{count_by_fold('voided')} AS fold_voided"),
    )
    total, voided = (
        f"coalesce(all_{name} - coalesce(get(fold_{name}, fold), 0), 0)"
        for name in ("seen", "voided")
    )
    odds = f"({voided} + {_PRIOR_ORDERS * base_rate}D) / ({total} - {voided} + {_PRIOR_ORDERS * (1 - base_rate)}D)"
    joined = orders.join(counts, F.expr(f"{feature} <=> value"), "left")
    return joined.selectExpr(*orders.columns, f"ln({odds}) AS log_odds_{feature}")
