"""Reporting on the gold layer, whose fact and dimension tables contain only rows that passed the quality gates."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.functions.times import truncate_to_month, timestamp
from tillhouse.model import CUSTOMERS, ORDER_ITEMS, ORDERS, REVIEWS, SourceTable
from tillhouse.operators.joins import as_of_join, with_membership_flag
from tillhouse.operators.versions import get_latest_per_key
from tillhouse.plans.dimensions import (
    DIM_ORDERS,
    DIM_PRODUCTS,
    DIM_STORES,
    history_table,
)
from tillhouse.plans.fact import fact_table
from tillhouse.scratch import materialize
from tillhouse.session import create_small_dataframe
from tillhouse.sources import StoredSource
from tillhouse.warehouse import Layer, Warehouse

_REPORT_SCHEMA = (
    "order_month date, region string, category string, line_count bigint, assumed_lines bigint, orders bigint,"
    f" customers bigint, units bigint, amount {TOTAL_TYPE}, refunded_amount {TOTAL_TYPE}"
)


@dataclass(frozen=True)
class GoldSource:
    """Expose the gold layer using the source table schemas.

    Orders and lines come from the fact table, reviews from bronze (they have no quality gate), and the rest from
    current dimension versions. Columns missing from gold are null, except customer columns, which come from staging.
    """

    warehouse: Warehouse

    def rows(self, table: SourceTable, after: datetime | None = None) -> DataFrame:
        if table is REVIEWS:
            return StoredSource(self.warehouse, Layer.BRONZE).rows(table, after)
        if table in (ORDERS, ORDER_ITEMS):
            lines_df = (
                fact_table(self.warehouse)
                .read()
                .withColumnRenamed("processed_at", table.cursor)
            )
            df = (
                get_latest_per_key(lines_df, [table.key], table.cursor)
                if table is ORDERS
                else lines_df
            )
        else:
            df = history_table(self.warehouse, f"dim_{table.name}").read_undated()
        if table is CUSTOMERS:
            staged_df = self.warehouse.copy_of(Layer.STAGING, table).read()
            df = df.join(staged_df.drop(*df.drop(table.key).columns), table.key, "left")
        df = _add_missing_columns(table, df).select(*table.columns)
        return (
            df if after is None else df.filter(F.col(table.cursor) > timestamp(after))
        )

    def history(self, table: SourceTable) -> DataFrame:
        """Return all stored versions of a dimension's rows."""
        return _add_missing_columns(
            table, history_table(self.warehouse, f"dim_{table.name}").read()
        )


def sales_report(warehouse: Warehouse) -> DataFrame:
    """Return monthly sales by region and category as of the sale date, using only the fact and dimension tables.

    Dimension history starts at the first refresh. Lines that are undated or predate their store's or product's first
    version use that version and count towards ``assumed_lines``. The result is empty if there is no fact table.
    """
    fact = fact_table(warehouse)
    if not fact.exists:
        return create_small_dataframe(warehouse.spark, [], _REPORT_SCHEMA)
    lines_df = fact.read().withColumn(
        "sold_at", F.coalesce("order_date", timestamp(datetime.min))
    )
    for dimension, attribute in ((DIM_STORES, "region"), (DIM_PRODUCTS, "category")):
        history_df = history_table(warehouse, dimension.name).read()
        column_mapping = {attribute: attribute, f"{attribute}_from": "valid_from"}
        lines_df = as_of_join(
            lines_df,
            history_df,
            dimension.key,
            "sold_at",
            column_mapping,
            extend_first=True,
        )
    refunds_df = (
        history_table(warehouse, DIM_ORDERS.name)
        .read_undated()
        .filter("order_status = 'Refunded'")
    )
    valid_from_expr = "greatest(region_from, category_from)"
    derived_columns = {
        "order_month": truncate_to_month("order_date"),
        "assumed": F.expr(
            f"coalesce(order_date < {valid_from_expr}, {valid_from_expr} IS NOT NULL)"
        ),
    }
    return _aggregate_sales(
        with_membership_flag(
            lines_df, "order_id", refunds_df.select("order_id"), "refunded"
        ).withColumns(derived_columns)
    )


def _aggregate_sales(lines_df: DataFrame) -> DataFrame:
    """Aggregate sales, computing each distinct count separately to avoid partial sums per order and customer."""
    group_keys = ("order_month", "region", "category")
    projected_df = lines_df.select(
        *group_keys,
        "order_id",
        "customer_id",
        "quantity",
        "line_amount",
        "assumed",
        "refunded",
    )
    grouped = materialize(projected_df).groupBy(*group_keys)
    aggregates_df = grouped.agg(
        F.expr("count(*) AS line_count"),
        F.expr("count_if(assumed) AS assumed_lines"),
        F.expr("sum(quantity) AS units"),
        total("line_amount").alias("amount"),
        total(F.expr("IF(refunded, line_amount, 0)")).alias("refunded_amount"),
    )
    for name, column in (("orders", "order_id"), ("customers", "customer_id")):
        aggregates_df = aggregates_df.unionByName(
            grouped.agg(F.count_distinct(column).alias(name)), allowMissingColumns=True
        )
    measures = (
        "line_count",
        "assumed_lines",
        "orders",
        "customers",
        "units",
        "amount",
        "refunded_amount",
    )
    return aggregates_df.groupBy(*group_keys).agg(
        *(F.max(name).alias(name) for name in measures)
    )


def _add_missing_columns(table: SourceTable, df: DataFrame) -> DataFrame:
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in table.columns.items()
        if name not in df.columns
    }
    return df.withColumns(missing)
