"""Recommendations of products that a customer has not yet purchased.

In this mixture model, a customer picks a category according to their preferences, then a product in proportion to its
buyer count. A preference is the category's share of the customer's distinct products, smoothed towards the global
share with a pseudo-count of ``prior``. A product's score is the resulting probability:

    buyers(product) * (bought(customer, category) / bought(category) + prior / bought) / (bought(customer) + prior)

Within a category, scores are proportional to popularity. A customer's top products therefore rank highest either in a
category they buy from or overall, so the rest can be pruned without changing the result.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.analytics.sales import Sales
from tillhouse.defaults import PREDICT_FROM
from tillhouse.functions.text import trim_lower_ascii
from tillhouse.model import PRODUCTS
from tillhouse.operators.joins import enable_skew_split
from tillhouse.operators.ordering import with_global_row_number
from tillhouse.scratch import materialize

# Each product is ranked within its category and overall. Categories are lowercased, so none can collide with 'ALL'.
_ALL_CATEGORIES = "'ALL'"
_EXPLODE_RANKINGS_EXPR = f"explode(array(category, {_ALL_CATEGORIES})) AS chart"
_PAGE_SIZE = 10_000


def product_recommendations(
    spark: SparkSession,
    folder: str,
    learn_before: date = PREDICT_FROM,
    places: int = 10,
    prior: float = 5.0,
) -> DataFrame:
    """Return each past buyer's top ``places`` products that only others have bought, ranked by descending ``score``."""
    sales = Sales.open(spark, folder)
    categories = sales.source.rows(PRODUCTS).select(
        "product_id", trim_lower_ascii("category").alias("category")
    )
    purchases = (
        sales.lines()
        .filter(f"order_date < TIMESTAMP_NTZ '{learn_before}'")
        .select("customer_id", "product_id")
        .dropna()
        .distinct()
        .join(enable_skew_split(categories, "product_id"), "product_id", "left")
        .fillna({"category": ""})
    )
    return recommend(materialize(purchases), places, prior)


def recommend(purchases: DataFrame, places: int, prior: float) -> DataFrame:
    """Compute recommendations from distinct rows of ``customer_id``, ``product_id`` and lowercase ``category``."""
    popularity = purchases.groupBy("product_id", "category").agg(
        F.expr("count(*) AS buyers")
    )
    rankings = with_global_row_number(
        popularity.selectExpr("product_id", "buyers", _EXPLODE_RANKINGS_EXPR),
        ["chart", F.desc("buyers"), "product_id"],
        "position",
    )
    candidates = (
        _get_top_candidates(purchases, rankings, places, prior)
        .join(rankings, "position")
        .filter("buyers * affinity >= bar")
        .selectExpr("customer_id", "product_id", "buyers * affinity AS strength")
    )
    # Purchases are unioned in with a null strength, which excludes products the customer has already bought.
    raw_scores = (
        candidates.unionByName(purchases.drop("category"), allowMissingColumns=True)
        .groupBy("customer_id", "product_id")
        .agg(
            F.expr("max(strength) AS strength"),
            F.expr("bool_or(strength IS NULL) AS owned"),
        )
        .filter("NOT owned")
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("strength"), "product_id"
    )
    return (
        raw_scores.withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {places}")
        .join(purchases.groupBy("customer_id").count(), "customer_id")
        .selectExpr(
            "customer_id",
            "place",
            "product_id",
            f"strength / (count + {prior}) AS score",
        )
    )


def _get_top_candidates(
    purchases: DataFrame, rankings: DataFrame, places: int, prior: float
) -> DataFrame:
    """Return enough top positions to cover ``places`` unpurchased products in each ranking a customer bought from.

    Any complete shortlist could fill the result alone, so its lowest score gives a pruning threshold (``bar``).
    """
    ranking_stats = rankings.groupBy("chart").agg(
        F.expr("min(position) AS top"),
        F.expr("max(position) AS bottom"),
        F.expr("sum(buyers) AS volume"),
    )
    affinity = f"IF(chart = {_ALL_CATEGORIES}, 0, count / volume) + double({prior}) / {max(purchases.count(), 1)}"
    pages = (
        purchases.selectExpr("customer_id", _EXPLODE_RANKINGS_EXPR)
        .groupBy("customer_id", "chart")
        .count()
        .join(enable_skew_split(ranking_stats, "chart"), "chart")
        .selectExpr(
            "*", f"{affinity} AS affinity", f"top + count + {places} - 1 AS depth"
        )
        .join(
            rankings.selectExpr("chart", "position AS depth", "buyers"),
            ["chart", "depth"],
            "left",
        )
        .selectExpr(
            "*",
            "max(coalesce(buyers * affinity, 0)) OVER (PARTITION BY customer_id) AS bar",
        )
        .withColumn("depth", F.least("depth", "bottom"))
        .selectExpr(
            "customer_id",
            "affinity",
            "bar",
            "depth",
            f"explode(sequence(top, depth, {_PAGE_SIZE})) AS page",
        )
    )
    # Customers who bought much of the catalogue have many candidates, so repartition by page to avoid skew.
    positions = (
        f"explode(sequence(page, least(page + {_PAGE_SIZE - 1}, depth))) AS position"
    )
    return pages.repartition("customer_id", "page").selectExpr(
        "customer_id", "affinity", "bar", positions
    )
