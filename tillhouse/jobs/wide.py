"""Jobs that build the wide table and other denormalized tables from join specs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model import OPERATIONAL_TABLES, REVIEWS
from tillhouse.operators.checks import run_checks
from tillhouse.operators.join_spec import Join, JoinSpec
from tillhouse.plans.gates import STAGING_CHECKS, WIDE_TABLE_CHECKS
from tillhouse.plans.quarantine import quarantine_invalid_rows
from tillhouse.plans.refresh import RefreshFailedError
from tillhouse.plans.staging import build_cleaned_tables
from tillhouse.plans.wide import ORDER_LINES, WIDE_TABLE, build_wide_table, wide_rows
from tillhouse.session import union_all
from tillhouse.sources import open_source
from tillhouse.warehouse import Layer, scratch_warehouse

SERVICE_AND_MARKDOWN = JoinSpec(
    table="orders",
    alias="header",
    joins=(
        Join("order_items", "line", "header.order_id = line.order_id", type="inner"),
        Join("employees", "employee", "header.employee_id = employee.employee_id"),
        Join("stores", "selling", "header.store_id = selling.store_id"),
        Join("stores", "home", "employee.store_id = home.store_id"),
        Join(
            "products",
            "product",
            "line.product_id = product.product_id AND product.is_active",
        ),
    ),
    columns={
        "order_item_id": "line.order_item_id",
        "order_id": "header.order_id",
        "order_month": "trunc(date(header.order_date), 'month')",
        "store_name": "selling.store_name",
        "home_store_name": "home.store_name",
        "served_away": "selling.store_id != home.store_id",
        "list_price": "product.unit_price",
        "markdown": "line.quantity * (product.unit_price - line.unit_price)",
    },
)

CUSTOMERS_AND_ORDERS = JoinSpec(
    table="customers",
    alias="customer",
    joins=(
        Join(
            "orders",
            "header",
            "customer.customer_id = header.customer_id",
            type="full outer",
        ),
    ),
    columns={
        "customer_id": "customer.customer_id",
        "order_id": "header.order_id",
        "loyalty_tier": "customer.loyalty_tier",
        "order_date": "header.order_date",
        "order_customer_id": "header.customer_id",
        "side": "CASE WHEN header.order_id IS NULL THEN 'customer_only'"
        " WHEN customer.customer_id IS NULL THEN 'order_only' ELSE 'both' END",
    },
)


def wide_table_build(
    spark: SparkSession, folder: str, spec: JoinSpec = ORDER_LINES
) -> DataFrame:
    """Build the wide table defined by ``spec`` from the valid current rows, write it, and read it back.

    The default grain is one row per order line, so downstream steps and analysts need no further joins.
    """
    cleaned_tables = build_cleaned_tables(open_source(spark, folder), spec.tables)
    return build_wide_table(scratch_warehouse(spark), cleaned_tables, spec).read()


def wide_spec_extended(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line's markdown from the active list price, flagging sales outside the employee's home store.

    The spec demonstrates joining a table twice, a chained lookup, an extra join condition and derived columns.
    """
    return wide_rows(open_source(spark, folder), SERVICE_AND_MARKDOWN)


def wide_spec_full_outer(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join customers and orders, keeping customers without orders and orders without a matching customer.

    ``side`` records which sides of the join are present, so one table shows both dormant accounts and orphaned orders.
    """
    return wide_rows(open_source(spark, folder), CUSTOMERS_AND_ORDERS)


def wide_spec_semi_anti(
    spark: SparkSession, folder: str, since: date = date(2026, 1, 1)
) -> DataFrame:
    """Return priced products that have been ordered but have no review on or after ``since``.

    These are candidates for review requests. Semi and anti joins filter the products without duplicating rows.
    """
    recent_review = f"product.product_id = review.product_id AND review.review_date >= DATE '{since}'"
    spec = JoinSpec(
        table="products",
        alias="product",
        joins=(
            Join(
                "order_items",
                "line",
                "product.product_id = line.product_id",
                type="semi",
            ),
            Join("reviews", "review", recent_review, type="anti"),
        ),
        columns={
            name: f"product.{name}"
            for name in ("product_id", "product_name", "category", "unit_price")
        },
    )
    source = open_source(spark, folder)
    return spec.build(
        build_cleaned_tables(source, ["products", "order_items"])
        | {"reviews": source.rows(REVIEWS)}
    )


def refresh_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid rows, write and validate the wide table, and return the quarantined rows with their reasons.

    Rejections cascade from customers to orders to order lines, so no accepted row is orphaned.
    """
    warehouse = scratch_warehouse(spark)
    valid_tables = quarantine_invalid_rows(open_source(spark, folder), warehouse)
    wide_table = build_wide_table(warehouse, valid_tables)
    check_results = run_checks(
        {**STAGING_CHECKS, **WIDE_TABLE_CHECKS},
        valid_tables | {WIDE_TABLE: wide_table.read()},
    )
    if failed := check_results.filter("NOT passed").collect():
        raise RefreshFailedError(f"the accepted rows still fail: {failed}")
    return union_all(
        warehouse.table(Layer.QUARANTINE, table.name)
        .read()
        .select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_id"),
            "reason",
        )
        for table in OPERATIONAL_TABLES
    )
