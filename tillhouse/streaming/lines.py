"""Streaming jobs that upsert order lines and match them to order headers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import line_amount
from tillhouse.functions.times import interval
from tillhouse.model import ORDER_ITEMS, ORDERS
from tillhouse.plans.staging import STAGING_MODELS
from tillhouse.sources.feed import VISIBLE_AT, ChangeFeed
from tillhouse.streaming.batch import MicroBatch, upsert_rows
from tillhouse.streaming.job import FeedJob
from tillhouse.warehouse import Layer, Layout, Table, scratch_warehouse

VALID_LINE_CONDITION = STAGING_MODELS[ORDER_ITEMS.name].valid


class CurrentLines(FeedJob):
    """Maintains the latest version of each order line, if valid. Uses no cursor, so late rows are never missed.

    Invalid versions are stored as tombstones so that an older version cannot restore a deleted line.
    """

    name = "current_order_items"
    tables = (ORDER_ITEMS,)

    def output(self) -> Table:
        return self.warehouse.table(
            Layer.STAGING, self.name, Layout(VISIBLE_AT, monthly=True)
        )

    def update(self, batch: MicroBatch, changes: DataFrame) -> None:
        lines_table = self.output()
        tombstones_table = self.warehouse.table(Layer.STATE, "withdrawn_order_items")
        key = ORDER_ITEMS.key
        timestamp_columns = (ORDER_ITEMS.cursor, VISIBLE_AT)
        latest_lines = batch.superseding(
            changes, [lines_table, tombstones_table], key, F.desc(VISIBLE_AT)
        )
        is_invalid = F.expr(f"({VALID_LINE_CONDITION}) IS NOT TRUE")
        priced_lines = latest_lines.select(
            *latest_lines.drop(*timestamp_columns).columns,
            line_amount().alias("line_amount"),
            *timestamp_columns,
        )
        # Write lines first, so a retry after a failure between the writes still treats the tombstones as new.
        lines_table.merge(
            priced_lines.withColumn("withdrawn", is_invalid), [key], delete="withdrawn"
        )
        tombstones_table.append(
            changes.filter(is_invalid).distinct(), batch.number, order=[key]
        )


class LineMatches(FeedJob):
    """Records whether each line and its order first became visible within ``tolerance`` of each other.

    Lines are written immediately, even if unmatched, and are re-evaluated if their order arrives later.
    """

    name = "order_line_matches"
    tables = (ORDERS, ORDER_ITEMS)
    tolerance = timedelta(hours=1)

    def output(self) -> Table:
        return self.warehouse.table(
            Layer.GOLD, self.name, Layout("line_visible_at", monthly=True)
        )

    def update(self, batch: MicroBatch, orders: DataFrame, lines: DataFrame) -> None:
        matches_table = self.output()
        headers_table = self.warehouse.table(
            Layer.STATE, "first_orders", Layout("order_visible_at", monthly=True)
        )
        orders = orders.selectExpr(
            "order_id", f"{VISIBLE_AT} AS order_visible_at", "customer_id", "store_id"
        )
        lines = lines.selectExpr(
            "order_item_id",
            "order_id",
            "product_id",
            f"{VISIBLE_AT} AS line_visible_at",
        )

        new_orders = batch.keep(
            batch.superseding(
                orders, [headers_table], ORDERS.key, F.asc("order_visible_at")
            )
        )
        new_lines = batch.superseding(
            lines, [matches_table], ORDER_ITEMS.key, F.asc("line_visible_at")
        )
        lines_to_rematch = batch.stored(
            matches_table, new_orders.select(ORDERS.key), like=lines
        )
        affected_lines = upsert_rows(lines_to_rematch, new_lines, ORDER_ITEMS.key)
        known_orders = upsert_rows(
            batch.stored(headers_table, affected_lines.select(ORDERS.key), like=orders),
            new_orders,
            ORDERS.key,
        )
        # Write matches first, so a retry after a failure between the writes still treats the orders as new.
        matches_table.merge(
            self._matched(affected_lines, known_orders), [ORDER_ITEMS.key]
        )
        headers_table.merge(new_orders, [ORDERS.key])

    def _matched(self, lines: DataFrame, orders: DataFrame) -> DataFrame:
        within_tolerance = F.abs(
            F.col("order_visible_at") - F.col("line_visible_at")
        ) <= interval(self.tolerance)
        headers = orders.withColumnRenamed("order_id", "header_id")
        return lines.join(
            headers, F.expr("order_id = header_id") & within_tolerance, "left"
        ).selectExpr(
            *lines.columns,
            "header_id IS NOT NULL AS matched",
            "order_visible_at",
            "customer_id",
            "store_id",
        )


def stream_order_items_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed's order line changes into a table of currently valid lines."""
    return CurrentLines(ChangeFeed(spark, folder), scratch_warehouse(spark)).catch_up()


def stream_order_line_match(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed's orders and lines, flagging whether each line's header arrived within one hour of it."""
    return LineMatches(ChangeFeed(spark, folder), scratch_warehouse(spark)).catch_up()
