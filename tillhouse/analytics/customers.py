"""Customer reports: lifetime value, cohort retention, distinct counts and identity resolution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.analytics.sales import Sales
from tillhouse.defaults import REPORT_DAY
from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.functions.text import normalise_email, normalise_phone
from tillhouse.functions.times import truncate_to_month
from tillhouse.model import CUSTOMERS
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import enable_skew_split
from tillhouse.operators.ordering import with_quantile_bucket
from tillhouse.sources import open_source


def customer_value(
    spark: SparkSession, folder: str, today: date = REPORT_DAY
) -> DataFrame:
    """Return each customer's order count, total spend, first and last order times, recency and spend quintile.

    Customers without orders have a count and spend of zero. Customers with equal spend share a quintile, so quintiles
    can differ in size.
    """
    sales = Sales.open(spark, folder)
    order_stats_df = (
        sales.orders()
        .groupBy("customer_id")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("sum(amount) AS amount"),
            F.expr("min(order_date) AS first_order_at"),
            F.expr("max(order_date) AS last_order_at"),
        )
    )
    customers_df = (
        sales.valid(CUSTOMERS)
        .join(order_stats_df, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(orders, 0) AS orders",
            f"CAST(coalesce(amount, 0) AS {TOTAL_TYPE}) AS amount",
            "first_order_at",
            "last_order_at",
            f"datediff(DATE '{today}', date(last_order_at)) AS recency_days",
        )
    )
    return with_quantile_bucket(
        customers_df, "amount", "customer_id", 5, "spend_quintile"
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer retention and revenue by cohort and months since first purchase.

    A customer's cohort is the month of their first order. Orders with a null customer or date are excluded.
    """
    monthly_spend_df = (
        Sales.open(spark, folder)
        .orders()
        .dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", truncate_to_month("order_date").alias("month"))
        .agg(total("amount").alias("amount"))
    )
    # Both windows have at most one row per month in each partition.
    cohorts_df = (
        monthly_spend_df.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(F.count("*").alias("customers"), total("amount").alias("amount"))
        .withColumn(
            "cohort_size", F.max("customers").over(Window.partitionBy("cohort_month"))
        )
    )
    return cohorts_df.selectExpr(
        "cohort_month",
        "months_since",
        "customers",
        "cohort_size",
        "customers / cohort_size AS retention",
        "amount",
    )


def approx_distinct_customers(
    spark: SparkSession, folder: str, sketch_bits: int = 14
) -> DataFrame:
    """Return order counts and approximate distinct customers by store and month. Null keys mark subtotals.

    Orders are scanned once to build a HyperLogLog sketch per store and month, and subtotals merge the sketches. Each
    sketch has ``2 ** sketch_bits`` registers; the default gives a standard error of about 0.8%.
    """
    sketches_df = (
        Sales.open(spark, folder)
        .orders()
        .dropna(subset=["customer_id", "store_id", "order_date"])
        .groupBy("store_id", truncate_to_month("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", sketch_bits).alias("buyers"),
        )
    )
    return sketches_df.cube("store_id", "order_month").agg(
        F.sum("orders").alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"),
    )


def customer_account_linking(spark: SparkSession, folder: str) -> DataFrame:
    """Map each account to a ``person_id``: the smallest customer ID transitively linked by a shared email or phone.

    One person often has several accounts, which inflates customer counts and understates retention.
    The ``accounts`` column is the number of accounts linked to that person.
    """
    accounts_df = open_source(spark, folder).rows(CUSTOMERS)
    contacts_df = accounts_df.select(
        "customer_id",
        F.posexplode(F.array(normalise_email("email"), normalise_phone("phone"))).alias(
            "kind", "contact"
        ),
    ).dropna()
    # Link accounts that share a contact to one hub account, creating one edge per account instead of one per pair.
    hubs_df = (
        contacts_df.groupBy("kind", "contact")
        .agg(F.expr("min(customer_id) AS hub"), F.expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    edges_df = contacts_df.join(
        enable_skew_split(hubs_df, "contact"), ["kind", "contact"]
    ).selectExpr("customer_id AS a", "hub AS b")
    return accounts_df.join(
        connected_components(edges_df), F.expr("customer_id = node"), "left"
    ).selectExpr(
        "customer_id",
        "coalesce(component, customer_id) AS person_id",
        "coalesce(size, 1) AS accounts",
    )
