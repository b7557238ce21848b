"""Streaming jobs for daily store revenue and stalled order alerts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.sales import line_measures, rollup_measures
from tillhouse.functions.money import line_amount
from tillhouse.functions.text import trim_lower_ascii
from tillhouse.functions.times import interval, timestamp
from tillhouse.model import ORDER_ITEMS, ORDERS
from tillhouse.operators.joins import enable_skew_split
from tillhouse.session import run_concurrently
from tillhouse.sources.feed import VISIBLE_AT, ChangeFeed
from tillhouse.streaming.batch import MicroBatch, upsert_rows
from tillhouse.streaming.job import FeedJob
from tillhouse.streaming.lines import VALID_LINE_CONDITION
from tillhouse.warehouse import Layer, Layout, Table, scratch_warehouse

_ARRIVAL_LAYOUT = Layout(VISIBLE_AT, monthly=True)


class StoreDailyRevenue(FeedJob):
    """Incrementally aggregates line count, units sold and revenue by store and day.

    Each batch retracts the previous contribution of the affected lines and adds their current one. A line is
    affected if it or its order has a new version.
    """

    name = "store_daily_revenue"
    tables = (ORDERS, ORDER_ITEMS)

    def output(self) -> Table:
        return self.warehouse.table(Layer.GOLD, self.name)

    def update(self, batch: MicroBatch, orders: DataFrame, lines: DataFrame) -> None:
        order_state = self.warehouse.table(
            Layer.STATE, "revenue_orders", _ARRIVAL_LAYOUT
        )
        line_state = self.warehouse.table(Layer.STATE, "revenue_lines", _ARRIVAL_LAYOUT)
        orders = orders.selectExpr(
            "order_id", "store_id", "date(order_date) AS order_day", VISIBLE_AT
        )
        lines = lines.select(
            "order_item_id", "order_id", "quantity", "unit_price", VISIBLE_AT
        )

        new_orders = batch.keep(
            batch.superseding(orders, [order_state], ORDERS.key, F.desc(VISIBLE_AT))
        )
        new_lines = batch.keep(
            batch.superseding(lines, [line_state], ORDER_ITEMS.key, F.desc(VISIBLE_AT))
        )
        superseded_lines = batch.stored(
            line_state, new_lines.select(ORDER_ITEMS.key), like=lines
        )
        lines_of_changed_orders = batch.stored(
            line_state, new_orders.select(ORDERS.key), like=lines
        )
        old_lines = superseded_lines.union(lines_of_changed_orders).distinct()
        old_orders = batch.stored(
            order_state, old_lines.union(new_lines).select(ORDERS.key), like=orders
        )

        old_revenue = _compute_revenue(old_lines, old_orders)
        new_revenue = _compute_revenue(
            upsert_rows(old_lines, new_lines, ORDER_ITEMS.key),
            upsert_rows(old_orders, new_orders, ORDERS.key),
        )
        # The summary depends on the previous contents of both state tables, so write it first, once per batch.
        self._adjust(batch, old_revenue, new_revenue)
        run_concurrently(
            self.warehouse.spark,
            lambda: order_state.merge(new_orders, [ORDERS.key]),
            lambda: line_state.merge(new_lines, [ORDER_ITEMS.key]),
        )

    def _adjust(
        self, batch: MicroBatch, old_revenue: DataFrame, new_revenue: DataFrame
    ) -> None:
        summary_table = self.output()
        key_columns = ["store_id", "order_day"]
        contributions = new_revenue.union(
            old_revenue.selectExpr(*key_columns, "-line_count", "-units", "-amount")
        )
        contributions = batch.keep(
            contributions.groupBy(key_columns).agg(*rollup_measures())
        )
        contributions = contributions.union(
            batch.stored(
                summary_table, contributions.select(key_columns), like=contributions
            )
        )
        totals = (
            contributions.groupBy(key_columns)
            .agg(*rollup_measures())
            .selectExpr("*", "line_count = 0 AS emptied")
        )
        summary_table.merge(totals, key_columns, delete="emptied", batch=batch.number)


def _compute_revenue(lines: DataFrame, orders: DataFrame) -> DataFrame:
    totals = (
        lines.filter(VALID_LINE_CONDITION)
        .withColumn("line_amount", line_amount())
        .groupBy("order_id")
        .agg(*line_measures())
    )
    return totals.join(orders, "order_id").select(
        "store_id", "order_day", "line_count", "units", "amount"
    )


class StalledOrders(FeedJob):
    """Maintains one alert per order not fulfilled, voided or refunded within ``patience`` of being placed.

    Deadlines are checked against event time: the maximum ``visible_at`` seen so far. An alert remains if the order
    completes after its deadline, and is retracted only if a late-arriving row shows that it completed in time.
    """

    name = "stalled_orders"
    tables = (ORDERS,)
    patience = timedelta(hours=48)

    def output(self) -> Table:
        return self.warehouse.table(Layer.GOLD, self.name)

    def update(self, batch: MicroBatch, changes: DataFrame) -> None:
        alerts_table = self.output()
        events_table = self.warehouse.table(
            Layer.STATE, "order_statuses", _ARRIVAL_LAYOUT
        )
        new_events = changes.select("order_id", VISIBLE_AT, "order_status")
        max_event_time = max(
            filter(
                None,
                (events_table.newest, new_events.agg(F.max(VISIBLE_AT)).first()[0]),
            ),
            default=datetime.min,
        )

        affected_ids = new_events.select("order_id")
        if events_table.row_count:
            # Recheck orders whose deadline had not yet passed, since they can time out without a new event.
            recent_events = events_table.read_between(
                events_table.newest - self.patience
            )
            affected_ids = affected_ids.union(
                recent_events.filter(
                    trim_lower_ascii("order_status") == "placed"
                ).select("order_id")
            )
        stalled_orders = self._stalled(
            new_events.unionByName(
                batch.stored(events_table, affected_ids, like=new_events)
            ),
            max_event_time,
        )
        existing_alerts = batch.stored(
            alerts_table, affected_ids, like=affected_ids
        ).withColumn("outdated", F.lit(True))
        # Write alerts first, because appending the events advances event time past the deadlines just checked.
        alerts_table.merge(
            stalled_orders.unionByName(existing_alerts, allowMissingColumns=True),
            ["order_id"],
            delete="outdated",
        )
        events_table.append(new_events, batch.number, order=["order_id"])

    def _stalled(self, events: DataFrame, max_event_time: datetime) -> DataFrame:
        overdue_orders = (
            events.withColumn("status", trim_lower_ascii("order_status"))
            .groupBy("order_id")
            .agg(
                F.expr(
                    f"min({VISIBLE_AT}) FILTER (WHERE status = 'placed') AS opened_at"
                ),
                F.expr(
                    f"min({VISIBLE_AT}) FILTER (WHERE status IN ('fulfilled', 'voided', 'refunded')) AS ended_at"
                ),
            )
            .withColumn("deadline", F.col("opened_at") + interval(self.patience))
            .filter(
                F.expr("ended_at IS NULL OR ended_at > deadline")
                & (F.col("deadline") < timestamp(max_event_time))
            )
        )
        events_until_deadline = events.join(
            enable_skew_split(overdue_orders, "order_id"), "order_id"
        ).filter(f"{VISIBLE_AT} <= deadline")
        return (
            enable_skew_split(events_until_deadline, "order_id")
            .groupBy("order_id", "opened_at", "deadline")
            .agg(F.max_by("order_status", VISIBLE_AT).alias("status_at_deadline"))
        )


def stream_store_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed's order and line changes and aggregate revenue by store and day."""
    return StoreDailyRevenue(
        ChangeFeed(spark, folder), scratch_warehouse(spark)
    ).catch_up()


def stream_stalled_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed's order changes and return alerts for orders not completed within 48 hours."""
    return StalledOrders(ChangeFeed(spark, folder), scratch_warehouse(spark)).catch_up()
