"""Fact table with one row per order line and its additive measures, partitioned by order month."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp
from tillhouse.operators.differences import diff_rows
from tillhouse.operators.neighbours import partition_by_id_range
from tillhouse.plans.ingest import NO_LOOKBACK
from tillhouse.plans.staging import CURSOR_FLOOR
from tillhouse.plans.wide import wide_table
from tillhouse.scratch import materialize
from tillhouse.warehouse import Layer, Layout, Table, Warehouse

FACT_TABLE = "fact_orders"
FACT_KEY = "order_item_id"

# Fact columns selected from the wide table.
LINE_COLUMNS = (
    "order_item_id",
    "order_id",
    "order_date",
    "order_status",
    "customer_id",
    "store_id",
    "employee_id",
    "product_id",
    "quantity",
    "unit_price",
    "line_amount",
)


def fact_table(warehouse: Warehouse) -> Table:
    return warehouse.table(Layer.GOLD, FACT_TABLE, Layout("order_date", monthly=True))


def build_fact_rows(lines_df: DataFrame, run_at: datetime) -> DataFrame:
    """Project order lines to the fact schema. ``total_amount`` is the line-level amount, so it is additive."""
    total_amount = F.col("line_amount").alias("total_amount")
    return lines_df.select(
        *LINE_COLUMNS, total_amount, timestamp(run_at).alias("processed_at")
    )


def merge_fact(warehouse: Warehouse, lines_df: DataFrame, run_at: datetime) -> Table:
    """Upsert lines ordered at or after the fact table's latest order date, or load all lines on the first run.

    This is cheap, but it misses changes to older orders and never deletes. Use :func:`reconcile_fact` for those.
    """
    fact = fact_table(warehouse)
    fact_df = build_fact_rows(lines_df, run_at)
    if fact.exists:
        fact.merge(
            fact_df.filter(
                F.col("order_date") >= timestamp(fact.newest or CURSOR_FLOOR)
            ),
            [FACT_KEY],
        )
    else:
        fact.overwrite(fact_df)
    return fact


def merge_wide_table(
    warehouse: Warehouse,
    run_at: datetime,
    lookback: timedelta = NO_LOOKBACK,
    full_refresh: bool = False,
) -> Table:
    """Upsert from the stored wide table like :func:`merge_fact`, with an optional ``lookback`` or full refresh."""
    fact = fact_table(warehouse)
    if full_refresh or not fact.exists:
        fact.overwrite(build_fact_rows(wide_table(warehouse).read(), run_at))
    else:
        fact.merge(
            build_fact_rows(
                partition_by_id_range(
                    read_incremental_lines(warehouse, lookback), FACT_KEY
                ),
                run_at,
            ),
            [FACT_KEY],
        )
    return fact


def read_incremental_lines(
    warehouse: Warehouse, lookback: timedelta = NO_LOOKBACK
) -> DataFrame:
    """Read the wide table from the fact table's latest order date minus ``lookback``, skipping earlier dates."""
    return wide_table(warehouse).read_between(
        (fact_table(warehouse).newest or CURSOR_FLOOR) - lookback
    )


def reconcile_fact(
    warehouse: Warehouse, lines_df: DataFrame, run_at: datetime
) -> DataFrame:
    """Sync the fact table to match ``lines_df`` exactly, and return the changes in :func:`diff_rows` format.

    Unchanged rows keep their ``processed_at`` and are not rewritten.
    """
    fact = fact_table(warehouse)
    changes_df = materialize(
        diff_rows(
            fact.read(), build_fact_rows(lines_df, run_at), FACT_KEY, LINE_COLUMNS
        )
    )
    merge_df = changes_df.selectExpr(
        "coalesce(new, old) AS row", "action = 'delete' AS withdrawn"
    )
    fact.merge(merge_df.select("row.*", "withdrawn"), [FACT_KEY], delete="withdrawn")
    return changes_df


def reload_fact_range(
    warehouse: Warehouse,
    lines_df: DataFrame,
    run_at: datetime,
    start: datetime,
    end: datetime,
) -> Table:
    """Replace the fact rows with an order date in ``[start, end)`` with the rows of ``lines_df`` in that range.

    If an order's date has moved into the range, its lines are also removed from the old date to avoid duplicates.
    """
    fact = fact_table(warehouse)
    order_date = F.col("order_date")
    new_df = build_fact_rows(lines_df, run_at).filter(
        (order_date >= timestamp(start)) & (order_date < timestamp(end))
    )
    stale_df = fact.read_between(start, end).selectExpr(FACT_KEY, "true AS stale")
    fact.merge(
        new_df.unionByName(stale_df, allowMissingColumns=True),
        [FACT_KEY],
        delete="stale",
    )
    return fact
