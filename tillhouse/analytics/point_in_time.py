"""Point-in-time reports that join sales to the product and customer versions valid on the order date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.gold import GoldSource
from tillhouse.analytics.sales import Sales
from tillhouse.functions.money import total
from tillhouse.functions.times import truncate_to_month
from tillhouse.model import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, SourceTable
from tillhouse.operators.history import build_history_from_changes
from tillhouse.operators.joins import as_of_join
from tillhouse.sources.feed import VISIBLE_AT, ChangeFeed


def fact_as_of_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sales line with its category, list price and loyalty tier as of the order date.

    Later dimension updates do not affect historical rows. The attributes are null for lines that predate the first
    dimension version or have no order date.
    """
    sales = Sales.open(spark, folder)
    orders = _join_as_of_order_date(
        sales.valid(ORDERS),
        sales,
        CUSTOMERS,
        customer_valid_from="valid_from",
        loyalty_tier="loyalty_tier",
    )
    lines = _join_as_of_order_date(
        sales.valid(ORDER_ITEMS).join(orders, "order_id"),
        sales,
        PRODUCTS,
        product_valid_from="valid_from",
        category="category",
        list_price="unit_price",
    )
    return lines.selectExpr(
        "order_item_id",
        "order_date",
        "product_id",
        "product_valid_from",
        "category",
        "list_price",
        "customer_id",
        "customer_valid_from",
        "loyalty_tier",
        "line_amount AS amount",
    )


def markdown_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compare actual revenue with revenue at point-in-time list prices, by month and category.

    ``realised_share`` is their ratio. Lines with no positive list price as of the order date are excluded.
    """
    sales = Sales.open(spark, folder)
    lines = _join_as_of_order_date(
        sales.lines(), sales, PRODUCTS, category="category", list_price="unit_price"
    )
    return (
        lines.filter("list_price > 0")
        .groupBy(truncate_to_month("order_date").alias("order_month"), "category")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr("count_if(unit_price < list_price) AS marked_down_lines"),
            total(F.expr("quantity * list_price")).alias("list_amount"),
            total("line_amount").alias("amount"),
        )
        .withColumn("realised_share", F.expr("double(amount) / double(list_amount)"))
    )


def revenue_by_tier_then_and_now(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate customers, orders and revenue by loyalty tier at the time of sale and current tier.

    Grouping by the current tier alone would attribute to it what customers spent before they joined it. When reading
    from a warehouse, tiers are null unless ``dim_customers`` tracks them.
    """
    sales = Sales.open(spark, folder)
    customer_totals = (
        _join_as_of_order_date(
            sales.orders(), sales, CUSTOMERS, tier_then="loyalty_tier"
        )
        .groupBy("customer_id", "tier_then")
        .agg(F.expr("count(*) AS orders"), total("amount").alias("amount"))
    )
    current_customers = _read_history(sales, CUSTOMERS).filter("valid_to IS NULL")
    return (
        customer_totals.join(
            current_customers.selectExpr("customer_id", "loyalty_tier AS tier_now"),
            "customer_id",
            "left",
        )
        .groupBy("tier_then", "tier_now")
        .agg(
            F.expr("count(customer_id) AS customers"),
            F.expr("sum(orders) AS orders"),
            total("amount").alias("amount"),
        )
    )


def _join_as_of_order_date(
    facts: DataFrame, sales: Sales, table: SourceTable, **columns: str
) -> DataFrame:
    return as_of_join(
        facts, _read_history(sales, table), table.key, "order_date", columns
    )


def _read_history(sales: Sales, table: SourceTable) -> DataFrame:
    """Return the table's SCD Type 2 history, built from the change feed or read from the warehouse."""
    if isinstance(sales.source, ChangeFeed):
        return build_history_from_changes(
            sales.source.versions(table), table.key, table.cursor, VISIBLE_AT
        )
    if isinstance(sales.source, GoldSource):
        return sales.source.history(table)
    raise FileNotFoundError(
        f"there is no history of {table.name} until the warehouse has been refreshed"
    )
