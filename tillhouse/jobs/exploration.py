"""Self-service data exploration for analysts: ad hoc SQL by table name and sampled sandboxes."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import LATEST_RUN
from tillhouse.functions.money import total
from tillhouse.model import OPERATIONAL_TABLES, ORDER_ITEMS
from tillhouse.plans.fact import merge_fact
from tillhouse.plans.sampling import write_customer_sample
from tillhouse.plans.staging import STAGING_MODELS, stage
from tillhouse.plans.wide import wide_rows
from tillhouse.scratch import create_scratch_folder
from tillhouse.session import map_concurrently, run_concurrently, union_all
from tillhouse.sources import open_source
from tillhouse.warehouse import Layer, scratch_warehouse
from tillhouse.warehouse.query import run_sql
from tillhouse.warehouse.sandbox import Sandbox

log = logging.getLogger(__name__)

# Pre-aggregate lines by order and orders by customer before each join to avoid skew from hot keys.
TIERS_BY_REGION_SQL = """
WITH by_order AS (
    SELECT order_id, store_id, customer_id, sum(quantity) AS units, sum(line_amount) AS amount
    FROM gold_fact_orders
    GROUP BY ALL
), by_customer AS (
    SELECT region, customer_id, count(*) AS orders, sum(units) AS units, sum(amount) AS amount
    FROM by_order LEFT JOIN staging_stores USING (store_id)
    GROUP BY ALL
)
SELECT region, loyalty_tier, count(customer_id) AS customers, sum(orders) AS orders, sum(units) AS units,
       CAST(sum(amount) AS decimal(31, 2)) AS amount
FROM by_customer LEFT JOIN staging_customers USING (customer_id)
GROUP BY ALL
"""

ORDER_TOTALS_SQL = """
SELECT * FROM (
    SELECT order_id, CAST(sum(quantity * unit_price) AS decimal(31, 2)) AS amount
    FROM operational_order_items
    WHERE quantity > 0 AND unit_price > 0
    GROUP BY order_id
) SEMI JOIN operational_orders USING (order_id)
"""

LINES_AT_LIST_PRICE_SQL = """
SELECT order_item_id, order_id, product_id, quantity,
       IF(line.unit_price > 0 AND product.unit_price > 0, product.unit_price, line.unit_price) AS unit_price,
       line.updated_at
FROM operational_order_items line LEFT JOIN operational_products product USING (product_id)
"""


def adhoc_sql(
    spark: SparkSession, folder: str, run_at: datetime = LATEST_RUN
) -> DataFrame:
    """Load the fact table and two staging tables, then query sales by region and loyalty tier.

    This is a usage example for :func:`run_sql`, which accepts any query over any layer.
    """
    source = open_source(spark, folder)
    warehouse = scratch_warehouse(spark)
    run_concurrently(
        spark,
        lambda: stage(
            source,
            warehouse,
            run_at,
            [STAGING_MODELS["stores"], STAGING_MODELS["customers"]],
        ),
        lambda: merge_fact(warehouse, wide_rows(source), run_at),
    )
    return run_sql(warehouse, TIERS_BY_REGION_SQL)


def sandbox_sample(
    spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Fork a sandbox with a ``fraction`` of the customers and their related rows, and return the sampled row IDs.

    The sample is small enough for development and preserves referential integrity.
    """
    source = open_source(spark, folder)
    sandbox = Sandbox(spark, create_scratch_folder(spark, "sandbox"))
    fork = sandbox.replace(
        folder, lambda target: write_customer_sample(source, target, fraction, seed)
    )
    return union_all(
        fork.copy_of(Layer.OPERATIONAL, table)
        .read()
        .selectExpr(f"'{table.name}' AS table_name", f"{table.key} AS row_id")
        for table in OPERATIONAL_TABLES
    )


def sandbox_sql_write(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's total at current list prices using SQL writes in a sandbox.

    One query saves the order totals to a new table, and another reprices the sandbox's order lines. The same write is
    rejected in production, so production amounts still match the saved totals.
    """
    source = open_source(spark, folder)
    production = scratch_warehouse(spark)
    tables = {
        table: production.copy_of(Layer.OPERATIONAL, table)
        for table in OPERATIONAL_TABLES
    }
    map_concurrently(
        spark, lambda table: tables[table].overwrite(source.rows(table)), tables
    )
    sandbox = Sandbox(spark, create_scratch_folder(spark, "sandbox"))
    sandbox.fork(production)
    run_sql(sandbox, ORDER_TOTALS_SQL, into="order_totals")
    repriced_df = run_sql(
        sandbox, LINES_AT_LIST_PRICE_SQL, into="operational_order_items"
    )
    try:
        run_sql(production, LINES_AT_LIST_PRICE_SQL, into="operational_order_items")
    except PermissionError as error:
        log.info("refused: %s", error)

    def sum_sales(alias: str) -> Column:
        is_sold = f"{alias}.quantity > 0 AND {alias}.unit_price > 0"
        return total(
            F.expr(f"IF({is_sold}, {alias}.quantity * {alias}.unit_price, 0)")
        ).alias(f"{alias}_amount")

    lines_df = production.copy_of(Layer.OPERATIONAL, ORDER_ITEMS).read()
    joined_df = lines_df.alias("production").join(
        repriced_df.alias("sandbox"), ORDER_ITEMS.key
    )
    repriced_count = F.expr(
        "count_if(NOT sandbox.unit_price <=> production.unit_price) AS repriced_lines"
    )
    totals_df = joined_df.groupBy("production.order_id").agg(
        sum_sales("sandbox"), sum_sales("production"), repriced_count
    )
    return run_sql(
        sandbox, "SELECT order_id, amount AS saved_amount FROM order_totals"
    ).join(totals_df, "order_id")
