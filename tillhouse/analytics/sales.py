"""The canonical definition of a sale, shared by all reports."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.gold import GoldSource
from tillhouse.functions.money import TOTAL_TYPE, line_amount
from tillhouse.model import ORDER_ITEMS, ORDERS, SourceTable
from tillhouse.plans.fact import LINE_COLUMNS, fact_table
from tillhouse.plans.staging import STAGING_MODELS
from tillhouse.sources import Source, StoredSource, open_source
from tillhouse.warehouse import Layer


@dataclass(frozen=True)
class Sales:
    """Reader for sales: order lines with a positive quantity and price whose order exists, in any status.

    Foreign keys are passed through unchanged, even if they have no matching parent row.
    """

    source: Source

    @staticmethod
    def open(spark: SparkSession, folder: str) -> "Sales":
        """Open sales from a change feed or loaded tables. A refreshed warehouse exposes only gold-layer sales."""
        source = open_source(spark, folder)
        if isinstance(source, StoredSource) and source.layer == Layer.BRONZE:
            return GoldSales(GoldSource(source.warehouse))
        return Sales(source)

    def valid(self, table: SourceTable) -> DataFrame:
        """Return the current rows that pass staging validation, without the cursor column."""
        return STAGING_MODELS[table.name].ready_to_join(self.source).drop(table.cursor)

    def lines(self) -> DataFrame:
        """Return sales lines joined to their orders, with ``line_amount`` added."""
        # Compute the amount after the join to keep the wide decimal column out of the shuffle.
        return (
            self.valid(ORDER_ITEMS)
            .join(self.valid(ORDERS), "order_id")
            .withColumn("line_amount", line_amount())
        )

    def orders(self) -> DataFrame:
        """Return each order that has sales lines, with its ``line_count``, ``units`` and ``amount``.

        Lines are aggregated before the join, so prefer this when product-level detail is not needed.
        """
        order_totals = self.valid(ORDER_ITEMS).groupBy("order_id").agg(*line_measures())
        # This join is one-to-one, so it can reuse the existing partitioning of both sides.
        order_headers = (
            STAGING_MODELS[ORDERS.name]
            .clean(self.source.rows(ORDERS))
            .drop(ORDERS.cursor)
        )
        return order_totals.join(order_headers, "order_id")


@dataclass(frozen=True)
class GoldSales(Sales):
    """Reader for sales in the gold fact table, where lines are already joined to their orders."""

    source: GoldSource

    def lines(self) -> DataFrame:
        return fact_table(self.source.warehouse).read().select(*LINE_COLUMNS)


def line_measures() -> list[Column]:
    """Return aggregate expressions for the additive measures ``line_count``, ``units`` and ``amount`` over lines."""
    return _build_measures("count(*)", "sum(quantity)", "sum(line_amount)")


def rollup_measures() -> list[Column]:
    """Return expressions that roll up the additive measures from pre-aggregated rows."""
    return _build_measures("sum(line_count)", "sum(units)", "sum(amount)")


def _build_measures(
    line_count_expr: str, units_expr: str, amount_expr: str
) -> list[Column]:
    return [
        F.expr(f"{line_count_expr} AS line_count"),
        F.expr(f"{units_expr} AS units"),
        F.expr(f"CAST({amount_expr} AS {TOTAL_TYPE}) AS amount"),
    ]
