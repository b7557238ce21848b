"""Fact table maintenance: incremental merge, full reconciliation and date range backfill."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.sales import Sales
from tillhouse.defaults import FIRST_RUN, LATEST_RUN, PREVIOUS_RUN, RUN_TIMES
from tillhouse.functions.money import total
from tillhouse.functions.times import truncate_to_month, timestamp
from tillhouse.plans.fact import (
    FACT_KEY,
    fact_table,
    merge_fact,
    reload_fact_range,
    reconcile_fact,
)
from tillhouse.plans.wide import wide_rows
from tillhouse.sources import ChangeFeed
from tillhouse.warehouse import scratch_warehouse


def fact_orders_merge(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Merge into the fact table at each run time and return it. Each line reflects the run that last wrote it.

    Later changes to older orders are not captured. Use :func:`fact_orders_repair` to apply them.
    """
    feed = ChangeFeed(spark, folder)
    warehouse = scratch_warehouse(spark)
    for run_at in run_times:
        merge_fact(warehouse, wide_rows(feed.at(run_at)), run_at)
    return fact_table(warehouse).read()


def fact_orders_repair(
    spark: SparkSession,
    folder: str,
    stored_at: datetime = PREVIOUS_RUN,
    repaired_at: datetime = LATEST_RUN,
) -> DataFrame:
    """Load sold lines as of ``stored_at``, reconcile to ``repaired_at`` and return each change with its amount delta.

    Each change carries the order's new values, or the old values if the line was deleted.
    """
    feed = ChangeFeed(spark, folder)
    warehouse = scratch_warehouse(spark)
    merge_fact(warehouse, Sales(feed.at(stored_at)).lines(), stored_at)
    changes_df = reconcile_fact(
        warehouse, Sales(feed.at(repaired_at)).lines(), repaired_at
    )
    return changes_df.selectExpr(
        FACT_KEY,
        "action",
        *(
            f"coalesce(new, old).{name} AS {name}"
            for name in ("order_id", "order_date", "order_status")
        ),
        "CAST(coalesce(new.line_amount, 0) - coalesce(old.line_amount, 0) AS decimal(22,2)) AS amount_change",
    )


def fact_backfill_range(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2025, 12, 1),
    end: datetime = datetime(2026, 1, 1),
    stored_at: datetime = FIRST_RUN,
    reloaded_at: datetime = LATEST_RUN,
) -> DataFrame:
    """Load sold lines as of ``stored_at``, backfill a date range as of ``reloaded_at`` and return monthly totals.

    This corrects a closed period of order dates without rebuilding the fact table. ``reloaded_lines`` confirms that
    no lines were reloaded in other months.
    """
    feed = ChangeFeed(spark, folder)
    warehouse = scratch_warehouse(spark)
    merge_fact(warehouse, Sales(feed.at(stored_at)).lines(), stored_at)
    fact_df = reload_fact_range(
        warehouse, Sales(feed.at(reloaded_at)).lines(), reloaded_at, start, end
    ).read()
    return fact_df.groupBy(truncate_to_month("order_date").alias("order_month")).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        total("line_amount").alias("amount"),
        F.count_if(F.col("processed_at") == timestamp(reloaded_at)).alias(
            "reloaded_lines"
        ),
    )
