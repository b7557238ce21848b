"""Revenue reports by location, category and time period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.analytics.sales import Sales, line_measures, rollup_measures
from tillhouse.functions.money import TOTAL_TYPE, line_amount, total
from tillhouse.functions.times import truncate_to_month
from tillhouse.model import ORDER_ITEMS, ORDERS, PRODUCTS, STORES
from tillhouse.operators.profile import approx_decimal_quantiles


def revenue_by_store_category(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate line count, units and revenue by store and product category.

    Unknown stores are grouped under null, as are products that are unknown or have no valid price.
    """
    sales = Sales.open(spark, folder)
    categories = sales.valid(PRODUCTS).selectExpr(
        "product_id", "category AS product_category"
    )
    subtotals = (
        sales.lines()
        .join(categories, "product_id", "left")
        .groupBy(F.expr("store_id AS named_store"), "product_category")
        .agg(*line_measures())
    )
    return (
        subtotals.join(sales.valid(STORES), F.expr("named_store = store_id"), "left")
        .groupBy("store_id", "store_name", "product_category")
        .agg(*rollup_measures())
    )


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of line count, exact distinct orders, units and revenue over region, category and month.

    The ``by_`` columns distinguish null values from subtotals. An order has one region and month, so order counts
    are additive across those dimensions. Only category needs a separate per-order subtotal; the rest of the cube is
    computed from a few thousand pre-aggregated rows.
    """
    sales = Sales.open(spark, folder)
    order_subtotals = (
        sales.valid(ORDER_ITEMS)
        .join(
            sales.valid(PRODUCTS).select("product_id", "category"), "product_id", "left"
        )
        # Partitioning by product would give nearly two partial aggregates per line. Rebalancing splits skewed orders.
        .select("order_id", "category", "quantity", "unit_price")
        .hint("rebalance", "order_id")
        .withColumn("line_amount", line_amount())
        .groupingSets([["order_id", "category"], ["order_id"]], "order_id", "category")
        .agg(F.expr("grouping(category) = 0 AS by_category"), *line_measures())
    )
    order_headers = sales.valid(ORDERS).join(sales.valid(STORES), "store_id", "left")
    category_keys = ["by_category", "category"]
    base_totals = (
        order_subtotals.join(
            order_headers.select(
                "order_id",
                "region",
                truncate_to_month("order_date").alias("order_month"),
            ),
            "order_id",
        )
        .groupBy(*category_keys, "region", "order_month")
        .agg(F.expr("count(*) AS orders"), *rollup_measures())
    )
    grouping_sets = [
        [*category_keys, *keys]
        for keys in (["region", "order_month"], ["region"], ["order_month"], [])
    ]
    cube = base_totals.groupingSets(
        grouping_sets, *category_keys, "region", "order_month"
    ).agg(
        F.expr("grouping(region) = 0 AS by_region"),
        F.expr("grouping(order_month) = 0 AS by_month"),
        F.expr("sum(orders) AS orders"),
        *rollup_measures(),
    )
    cube_keys = (
        "by_region",
        "by_category",
        "by_month",
        "region",
        "category",
        "order_month",
    )
    return cube.select(*cube_keys, "line_count", "orders", "units", "amount")


def store_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue per store, with rolling 7-day, month-to-date and same-day-last-week amounts.

    Windows span calendar days rather than rows. Days without sales count as zero and produce no output row.
    """
    daily_sales = (
        Sales.open(spark, folder)
        .orders()
        .dropna(subset=["store_id", "order_date"])
        .groupBy("store_id", F.to_date("order_date").alias("order_day"))
        .agg(F.count("*").alias("orders"), total("amount").alias("amount"))
    )
    # With one row per store and day, window partitions stay small regardless of sales volume.
    store_window = Window.partitionBy("store_id").orderBy(F.unix_date("order_day"))
    windows = {
        "amount_7d": store_window.rangeBetween(-6, 0),
        "amount_month_to_date": Window.partitionBy(
            "store_id", truncate_to_month("order_day")
        ).orderBy("order_day"),
        "amount_week_before": store_window.rangeBetween(-7, -7),
    }
    return daily_sales.withColumns(
        {
            name: F.coalesce(F.sum("amount").over(window), F.lit(0)).cast(TOTAL_TYPE)
            for name, window in windows.items()
        }
    )


def approx_order_value_quantiles(
    spark: SparkSession, folder: str, accuracy: int = 2000
) -> DataFrame:
    """Return each store's order count and approximate ``p50``, ``p90`` and ``p99`` order values.

    Quantiles are computed from mergeable sketches. Each is an actual order value, with a rank error of at most
    ``1 / accuracy`` of the store's order count.
    """
    order_values = Sales.open(spark, folder).orders().select("store_id", "amount")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return approx_decimal_quantiles(
        order_values, "store_id", "amount", quantiles, accuracy
    ).withColumnRenamed("rows", "orders")
