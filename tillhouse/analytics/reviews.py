"""Reports that combine product reviews with sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.analytics.sales import Sales, line_measures
from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.model import PRODUCTS, REVIEW_FIELDS, REVIEWS
from tillhouse.operators.joins import enable_skew_split

HAS_VALID_RATING = "rating BETWEEN 1 AND 5"
HAS_LOW_RATING = "rating IN (1, 2)"


def deduplicate_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of a review. An edited review is kept as a separate record."""
    return raw_reviews.select(*REVIEW_FIELDS).distinct()


def product_reviews_and_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return units, revenue, refunded units, review counts and mean rating for every product.

    Helps identify products that sell well but are poorly rated. Reviews are deduplicated, and only ratings from
    1 to 5 are included.
    """
    sales = Sales.open(spark, folder)
    refunded_units = F.expr(
        "sum(IF(order_status = 'Refunded', quantity, 0)) AS refunded_units"
    )
    sales_totals = (
        sales.lines().groupBy("product_id").agg(*line_measures(), refunded_units)
    )
    review_stats = (
        deduplicate_reviews(sales.source.rows(REVIEWS).filter(HAS_VALID_RATING))
        .groupBy("product_id")
        .agg(
            F.expr("count(*) AS review_count"),
            F.expr(f"count_if({HAS_LOW_RATING}) AS low_reviews"),
            F.expr("avg(rating) AS mean_rating"),
        )
    )
    products = (
        sales.source.rows(PRODUCTS)
        .join(sales_totals, "product_id", "left")
        .join(review_stats, "product_id", "left")
    )
    return products.selectExpr(
        "product_id",
        "product_name",
        "coalesce(units, 0) AS units",
        f"CAST(coalesce(amount, 0) AS {TOTAL_TYPE}) AS amount",
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("refunded_units", "review_count", "low_reviews")
        ),
        "mean_rating",
    )


def reviews_verified_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Return each review with the reviewer's purchase count and latest order for the product as of the review date.

    Joining reviews directly to purchases would cause a row explosion on hot keys, such as a walk-in account and a
    best seller. Instead, both are aggregated by day and a single cumulative window runs per customer and product.
    """
    sales = Sales.open(spark, folder)
    join_keys = ["customer_id", "product_id"]
    reviews = sales.source.rows(REVIEWS).select(
        "review_id", "product_id", "customer_id", "review_date"
    )
    review_days = reviews.selectExpr(*join_keys, "review_date AS day").dropna()
    reviewed_keys = enable_skew_split(
        review_days.select(join_keys).distinct(), "product_id"
    )
    reviewed_lines = (
        sales.lines()
        .filter("order_date IS NOT NULL")
        .join(reviewed_keys, join_keys, "left_semi")
    )
    purchases = (
        enable_skew_split(reviewed_lines, "product_id")
        .select(*join_keys, "order_date", "order_id")
        .distinct()
        .selectExpr(
            *join_keys,
            "date(order_date) AS day",
            "struct(order_date, order_id) AS purchase",
        )
    )
    running_window = Window.partitionBy(*join_keys).orderBy("day")
    cumulative_purchases = (
        purchases.unionByName(review_days, allowMissingColumns=True)
        .groupBy(*join_keys, "day")
        .agg(F.count("purchase").alias("purchases"), F.max("purchase").alias("latest"))
        .withColumns(
            {
                "purchases": F.sum("purchases").over(running_window),
                "latest": F.max("latest").over(running_window),
            }
        )
        .withColumnRenamed("day", "review_date")
    )
    return (
        reviews.distinct()
        .join(cumulative_purchases, [*join_keys, "review_date"], "left")
        .selectExpr(
            *reviews.columns,
            "latest IS NOT NULL AS verified",
            "coalesce(purchases, 0) AS purchases",
            "latest.order_id",
            "datediff(review_date, date(latest.order_date)) AS days_after",
        )
    )
