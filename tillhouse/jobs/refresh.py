"""End-to-end replays of the refresh pipeline, covering scheduled runs and failure recovery."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import astuple
from datetime import datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.gold import sales_report
from tillhouse.audits.inventory import inventory
from tillhouse.defaults import FIRST_RUN, PREVIOUS_RUN, RUN_TIMES
from tillhouse.functions.money import TOTAL_TYPE, total
from tillhouse.plans.fact import FACT_TABLE
from tillhouse.plans.gates import Gates
from tillhouse.plans.refresh import RefreshOptions, refresh
from tillhouse.plans.wide import WIDE_TABLE
from tillhouse.session import map_concurrently, create_small_dataframe
from tillhouse.sources import ChangeFeed
from tillhouse.warehouse import Layer, Layout, Table, Warehouse, scratch_warehouse

# Standard checks as warnings, plus two staging checks and longer freshness limits for the rarely updated stores table.
LENIENT_GATES_PATH = str(Path(__file__).with_name("lenient_gates.json"))

_STEP_SCHEMA = "run_at timestamp_ntz, step string, status string, row_count bigint, failures bigint"
_LINE_TABLES_BY_STEP = {
    "staging_refresh": (Layer.STAGING, "order_items"),
    "quarantine": (Layer.QUARANTINE, "order_items"),
    "wide_table_build": (Layer.WIDE, WIDE_TABLE),
    "fact_orders_merge": (Layer.GOLD, FACT_TABLE),
}


def daily_refresh(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Refresh one warehouse at each run time and report each step's status, row count and failures.

    This shows which run and quality gate would fail first for a given source. A failed run does not block the next
    one.
    """
    feed = ChangeFeed(spark, folder)
    warehouse = scratch_warehouse(spark)
    rows = [
        (run_at, step, result.status, result.row_count, result.failures)
        for run_at in run_times
        for step, result in refresh(feed.at(run_at), warehouse, run_at).steps.items()
    ]
    return create_small_dataframe(spark, rows, _STEP_SCHEMA)


def daily_refresh_quarantine(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Like :func:`daily_refresh`, but quarantine invalid rows so that only a stale source fails a run.

    Each step that writes order lines also reports their total ``amount``. Every staged line ends up in either
    quarantine or the wide table, so the amounts can be reconciled.
    """
    feed = ChangeFeed(spark, folder)
    warehouse = scratch_warehouse(spark)
    rows = []

    def sum_amount(step: str) -> tuple[str, Decimal]:
        return step, warehouse.table(*_LINE_TABLES_BY_STEP[step]).read().agg(
            total("line_amount")
        ).first()[0] or Decimal(0)

    for run_at in run_times:
        steps = refresh(
            feed.at(run_at), warehouse, run_at, RefreshOptions(quarantine=True)
        ).steps
        amounts = dict(
            map_concurrently(
                spark,
                sum_amount,
                [step for step in _LINE_TABLES_BY_STEP if steps[step].status == "ok"],
            )
        )
        rows += [
            (run_at, step, r.status, r.row_count, r.failures, amounts.get(step))
            for step, r in steps.items()
        ]
    return create_small_dataframe(spark, rows, f"{_STEP_SCHEMA}, amount {TOTAL_TYPE}")


def refresh_declared_gates(
    spark: SparkSession,
    folder: str,
    gates_file: str = LENIENT_GATES_PATH,
    run_times: Sequence[datetime] = RUN_TIMES,
) -> DataFrame:
    """Refresh one warehouse at each run time with the quality gates in ``gates_file`` and report every check result.

    Use this to test new checks and thresholds on historical data before they can fail a production run.
    ``stored_rows`` is the checked table's row count at the end of the run.
    """
    feed = ChangeFeed(spark, folder)
    warehouse = scratch_warehouse(spark)
    rows = []
    options = RefreshOptions(gates=Gates.read(gates_file))
    for run_at in run_times:
        for step in refresh(feed.at(run_at), warehouse, run_at, options).steps.values():
            rows += [
                (run_at, *astuple(c), warehouse.table(c.layer, c.table_name).row_count)
                for c in step.checks
            ]
    return create_small_dataframe(
        spark,
        rows,
        "run_at timestamp_ntz, layer string, table_name string, column_name string, check_name string, status string,"
        " failures bigint, stored_rows bigint",
    )


def gold_sales_report(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Build a warehouse with quarantine enabled and run :func:`sales_report` on its fact and dimension tables.

    Quarantined rows are excluded from all metrics.
    """
    feed = ChangeFeed(spark, folder)
    warehouse = scratch_warehouse(spark)
    for run_at in run_times:
        refresh(feed.at(run_at), warehouse, run_at, RefreshOptions(quarantine=True))
    return sales_report(warehouse)


class TableUnavailableError(OSError):
    """Raised when a table cannot be accessed."""


class WarehouseWithOutage(Warehouse):
    """A warehouse that simulates an outage of one table, so a run fails there with other tables already written."""

    def __init__(self, warehouse: Warehouse, layer: str, name: str):
        super().__init__(warehouse.spark, warehouse.location)
        self._unreachable = (layer, name)

    def table(self, layer: str, name: str, layout: Layout | None = None) -> Table:
        if (layer, name) == self._unreachable:
            raise TableUnavailableError(f"{layer}/{name} cannot be reached")
        return super().table(layer, name, layout)


def daily_refresh_restart(
    spark: SparkSession,
    folder: str,
    run_times: Sequence[datetime] = (FIRST_RUN, PREVIOUS_RUN),
    outages: Sequence[tuple[str, str]] = (
        (Layer.BRONZE, "order_items"),
        (Layer.GOLD, "dim_orders"),
    ),
) -> DataFrame:
    """Simulate failure recovery by injecting each of the ``outages`` into the last run and restarting after each.

    Returns the warehouse inventory, which must match the inventory produced by uninterrupted runs.
    """
    feed = ChangeFeed(spark, folder)
    warehouse = scratch_warehouse(spark)
    *earlier_run_times, last_run_at = run_times
    for run_at in earlier_run_times:
        refresh(feed.at(run_at), warehouse, run_at)
    for layer, name in outages:
        with suppress(TableUnavailableError):
            refresh(
                feed.at(last_run_at),
                WarehouseWithOutage(warehouse, layer, name),
                last_run_at,
            )
    refresh(feed.at(last_run_at), warehouse, last_run_at)
    return inventory(warehouse)
