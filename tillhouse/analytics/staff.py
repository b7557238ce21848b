"""Employee sales performance and store headcount reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.sales import Sales
from tillhouse.defaults import REPORT_DAY
from tillhouse.functions.money import total
from tillhouse.functions.times import truncate_to_month
from tillhouse.model import EMPLOYEES
from tillhouse.operators.history import build_monthly_snapshots
from tillhouse.operators.joins import enable_skew_split
from tillhouse.operators.ordering import apply_to_ordered_groups
from tillhouse.scratch import materialize
from tillhouse.sources.feed import VISIBLE_AT, ChangeFeed


def employee_sales_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank employees by revenue within each store and month, with their orders, voided orders and revenue share.

    Sales are attributed to the store on the order. Revenue includes voided orders, and ties get the same rank.
    """
    sales = Sales.open(spark, folder)
    group_keys = ["order_month", "store_id"]
    employee_sales = materialize(
        sales.orders()
        .dropna(subset=["order_date", "store_id"])
        .groupBy(
            truncate_to_month("order_date").alias("order_month"),
            "store_id",
            "employee_id",
        )
        .agg(
            F.expr("count(*) AS orders"),
            F.expr("count_if(order_status = 'Voided') AS voided_orders"),
            total("amount").alias("amount"),
        )
        .join(sales.valid(EMPLOYEES).select("employee_id", "role"), "employee_id")
    )
    store_totals = employee_sales.groupBy(group_keys).agg(
        F.expr("sum(amount) AS store_amount")
    )
    employee_sales = employee_sales.withColumn("descending", -F.col("amount"))
    ranked = apply_to_ordered_groups(
        employee_sales,
        group_keys,
        "descending",
        lambda groups, df: groups.rank(df, "place"),
    )
    return (
        enable_skew_split(ranked, "store_id")
        .join(enable_skew_split(store_totals, "store_id"), group_keys)
        .selectExpr(
            *group_keys,
            "employee_id",
            "role",
            "orders",
            "voided_orders",
            "amount",
            "int(place) AS place",
            "double(amount) / double(store_amount) AS store_share",
        )
    )


def staff_headcount_as_of(
    spark: SparkSession,
    folder: str,
    first: date = date(2025, 3, 1),
    last: date = REPORT_DAY,
) -> DataFrame:
    """Return total headcount, active headcount and arrivals per store at the start of each month.

    Arrivals are new hires and transfers since the previous month. Unknown and null store ids form their own groups.
    """
    versions = ChangeFeed(spark, folder).versions(EMPLOYEES)
    changes = versions.select(
        EMPLOYEES.key, "store_id", "is_active", EMPLOYEES.cursor, VISIBLE_AT
    )
    snapshots = build_monthly_snapshots(
        changes, EMPLOYEES.key, EMPLOYEES.cursor, VISIBLE_AT, first, last
    )
    is_new_to_store = (
        "month_before.employee_id IS NULL OR NOT month_before.store_id <=> store_id"
    )
    return snapshots.groupBy("as_of", "store_id").agg(
        F.expr("count(*) AS employees"),
        F.expr("count_if(is_active) AS active"),
        F.expr(f"count_if({is_new_to_store}) AS arrivals"),
    )
