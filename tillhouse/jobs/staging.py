"""Incremental merges into staging, using the change feed's current rows in place of the bronze layer."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import RUN_TIMES
from tillhouse.functions.money import total
from tillhouse.model import (
    CUSTOMERS,
    EMPLOYEES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    SourceTable,
)
from tillhouse.plans.staging import STAGING_MODELS, StagingModel, stage
from tillhouse.session import create_small_dataframe
from tillhouse.sources import ChangeFeed
from tillhouse.warehouse import Layer, scratch_warehouse

RunTimes = Sequence[datetime]


def staging_refresh(
    spark: SparkSession, folder: str, run_times: RunTimes = RUN_TIMES
) -> DataFrame:
    """Stage all tables at each run time and report merged and total rows, high-water marks and the total line amount.

    The totals make it easy to spot data that a run dropped or duplicated.
    """
    feed = ChangeFeed(spark, folder)
    warehouse = scratch_warehouse(spark)
    rows = []
    for run_at in run_times:
        for result in stage(feed.at(run_at), warehouse, run_at):
            table = result.table
            has_amounts = result.table_name == ORDER_ITEMS.name
            amount = (
                table.read().agg(total("line_amount")).first()[0]
                if has_amounts
                else None
            )
            rows.append(
                (
                    run_at,
                    result.table_name,
                    result.merged,
                    table.row_count,
                    table.newest,
                    amount,
                )
            )
    return create_small_dataframe(
        spark,
        rows,
        "run_at timestamp_ntz, table_name string, merged bigint, row_count bigint, high_water timestamp_ntz,"
        " amount decimal(31,2)",
    )


def staging_customers_merge(
    spark: SparkSession, folder: str, run_times: RunTimes = RUN_TIMES
) -> DataFrame:
    """Return the staged customers after all runs. Rows with no email are kept for the quality gate to flag."""
    return _build_staging_table(spark, folder, run_times, CUSTOMERS)


def staging_stores_merge(
    spark: SparkSession, folder: str, run_times: RunTimes = RUN_TIMES
) -> DataFrame:
    """Return the staged stores after all runs."""
    return _build_staging_table(spark, folder, run_times, STORES)


def staging_products_merge(
    spark: SparkSession, folder: str, run_times: RunTimes = RUN_TIMES
) -> DataFrame:
    """Return the staged products after all runs. A product whose price is removed keeps its last valid values."""
    return _build_staging_table(spark, folder, run_times, PRODUCTS)


def staging_employees_merge(
    spark: SparkSession, folder: str, run_times: RunTimes = RUN_TIMES
) -> DataFrame:
    """Return the staged employees after all runs, including inactive employees."""
    return _build_staging_table(spark, folder, run_times, EMPLOYEES)


def staging_orders_merge(
    spark: SparkSession, folder: str, run_times: RunTimes = RUN_TIMES
) -> DataFrame:
    """Return the staged orders after all runs, regardless of status."""
    return _build_staging_table(spark, folder, run_times, ORDERS)


def staging_order_items_merge(
    spark: SparkSession, folder: str, run_times: RunTimes = RUN_TIMES
) -> DataFrame:
    """Return the staged order lines and their amounts after all runs, limited to positive quantities and prices."""
    return _build_staging_table(spark, folder, run_times, ORDER_ITEMS)


def staging_schema_append(
    spark: SparkSession, folder: str, run_times: RunTimes = RUN_TIMES
) -> DataFrame:
    """Stage customers with schema evolution: after the first run, the model drops ``phone`` and adds two columns.

    No rebuild is needed: the new columns are null in rows written before the change, and ``phone`` is null in rows
    written after it.
    """
    common_columns = ("customer_id", "first_name", "last_name", "email")
    old_model = StagingModel(
        CUSTOMERS, columns=(*common_columns, "phone", "updated_at")
    )
    new_model = StagingModel(
        CUSTOMERS,
        columns=(*common_columns, "signup_date", "loyalty_tier", "updated_at"),
    )
    return _replay_staging(
        spark,
        folder,
        {run_at: new_model if i else old_model for i, run_at in enumerate(run_times)},
        CUSTOMERS,
    )


def _build_staging_table(
    spark: SparkSession, folder: str, run_times: RunTimes, table: SourceTable
) -> DataFrame:
    return _replay_staging(
        spark, folder, dict.fromkeys(run_times, STAGING_MODELS[table.name]), table
    )


def _replay_staging(
    spark: SparkSession,
    folder: str,
    models_by_run: dict[datetime, StagingModel],
    table: SourceTable,
) -> DataFrame:
    feed = ChangeFeed(spark, folder)
    warehouse = scratch_warehouse(spark)
    for run_at, model in models_by_run.items():
        stage(feed.at(run_at), warehouse, run_at, [model])
    return warehouse.copy_of(Layer.STAGING, table).read()
