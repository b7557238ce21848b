"""Product revenue rankings and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.analytics.sales import Sales, line_measures
from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.functions.times import truncate_to_month
from tillhouse.model import PRODUCTS
from tillhouse.operators.itemsets import Baskets
from tillhouse.operators.ordering import with_global_row_number


def top_products_by_category(
    spark: SparkSession, folder: str, places: int = 10
) -> DataFrame:
    """Return the top products by revenue for each category and month, breaking ties by lowest product id.

    Only products with a valid price are ranked. Each uses its current category, without normalising the spelling.
    """
    sales = Sales.open(spark, folder)
    monthly_sales = (
        sales.lines()
        .filter("order_date IS NOT NULL")
        .groupBy(truncate_to_month("order_date").alias("order_month"), "product_id")
        .agg(*line_measures())
    )
    rank_window = Window.partitionBy("order_month", "category").orderBy(
        F.desc("amount"), "product_id"
    )
    return (
        monthly_sales.join(sales.valid(PRODUCTS), "product_id")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {places}")
        .select(
            "order_month",
            "category",
            "place",
            "product_id",
            "product_name",
            "units",
            "amount",
        )
    )


def product_revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all sold products by revenue and compute their cumulative share of total revenue.

    Useful for Pareto analysis. Product ids missing from the catalogue are included.
    """
    lines = Sales.open(spark, folder).lines().filter("product_id IS NOT NULL")
    revenue = lines.groupBy("product_id").agg(total("line_amount").alias("amount"))
    ranked = with_global_row_number(
        revenue, [F.desc("amount"), "product_id"], "place", running_sum_of="amount"
    )
    return ranked.selectExpr(
        "product_id",
        "place",
        "amount",
        f"CAST(running_amount AS {TOTAL_TYPE}) AS running_amount",
        "double(running_amount) / double(total_amount) AS running_share",
    )


def basket_pairs(spark: SparkSession, folder: str, min_baskets: int = 5) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders, with their lift.

    A lift above 1 means the products are bought together more often than expected if they were independent.
    """
    baskets = _load_baskets(spark, folder, min_baskets)
    return (
        baskets.frequent_pairs()
        .toDF("product_a", "product_b", "together")
        .join(baskets.supports.toDF("product_a", "baskets_a"), "product_a")
        .join(baskets.supports.toDF("product_b", "baskets_b"), "product_b")
        .select("product_a", "product_b", "together", "baskets_a", "baskets_b")
        .withColumn(
            "lift",
            F.expr(
                f"double(together) * {baskets.count()} / (double(baskets_a) * baskets_b)"
            ),
        )
    )


def frequent_product_sets(
    spark: SparkSession, folder: str, min_baskets: int = 20, max_size: int = 4
) -> DataFrame:
    """Find bundle candidates: itemsets of two or more products that occur in at least ``min_baskets`` orders."""
    itemsets = _load_baskets(spark, folder, min_baskets).frequent_sets(max_size)
    product_exprs = [f"get(items, {i}) AS product_{i + 1}" for i in range(max_size)]
    return itemsets.selectExpr(
        *product_exprs, "size(items) AS set_size", "support AS baskets"
    )


def _load_baskets(spark: SparkSession, folder: str, min_baskets: int) -> Baskets:
    lines = Sales.open(spark, folder).lines()
    return Baskets(
        lines.selectExpr("order_id AS basket", "product_id AS item"), min_baskets
    )
