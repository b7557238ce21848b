"""SCD Type 2 history tables, built from periodic snapshots or backfilled from the full change feed."""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.sales import Sales
from tillhouse.defaults import RUN_TIMES
from tillhouse.model import ORDER_ITEMS, ORDERS
from tillhouse.operators.history import build_history_from_changes
from tillhouse.plans.dimensions import (
    DIM_CUSTOMERS,
    DIM_EMPLOYEES,
    DIM_ORDERS,
    DIM_PRODUCTS,
    DIM_STORES,
    DIMENSIONS,
    Dimension,
    history_table,
    snapshot_dimensions,
    build_dimension_sources,
    with_version_ids,
)
from tillhouse.scratch import materialize
from tillhouse.session import create_small_dataframe
from tillhouse.sources.feed import VISIBLE_AT, ChangeFeed
from tillhouse.warehouse import Warehouse, scratch_warehouse

RunTimes = Sequence[datetime]

DIM_CUSTOMER_PROFILES = Dimension(
    "dim_customer_profiles",
    "customers",
    "customer_id",
    ("first_name", "last_name", "email", "loyalty_tier"),
    stamped_by_run=True,
    changes_only=True,
)


def dimension_snapshots(
    spark: SparkSession, folder: str, run_times: RunTimes = RUN_TIMES
) -> DataFrame:
    """Snapshot all five dimensions at each run time and report opened, closed, total and current version counts.

    This shows how fast each history grows. Dimensions versioned by run time add a version per member on every run.
    """
    feed = ChangeFeed(spark, folder)
    warehouse = scratch_warehouse(spark)
    rows = [
        (run_at, *astuple(snapshot))
        for run_at in run_times
        for snapshot in snapshot_dimensions(
            warehouse,
            build_dimension_sources(feed.at(run_at), DIMENSIONS),
            run_at,
            DIMENSIONS,
        )
    ]
    return create_small_dataframe(
        spark,
        rows,
        "run_at timestamp_ntz, table_name string, opened bigint, closed bigint, row_count bigint,"
        " open_rows bigint",
    )


def dim_products_history(
    spark: SparkSession, folder: str, run_times: RunTimes = RUN_TIMES
) -> DataFrame:
    """Build the history of priced products, adding a version whenever a run sees a new update timestamp.

    Supports point-in-time name and price lookups. If a product's price is removed, its last version stays open.
    """
    return _build_dimension_history(spark, folder, run_times, DIM_PRODUCTS)


def dim_stores_history(
    spark: SparkSession, folder: str, run_times: RunTimes = RUN_TIMES
) -> DataFrame:
    """Build the history of store names, locations and types, with a version per new update timestamp seen by a run."""
    return _build_dimension_history(spark, folder, run_times, DIM_STORES)


def dim_employees_history(
    spark: SparkSession, folder: str, run_times: RunTimes = RUN_TIMES
) -> DataFrame:
    """Build the employee history, adding a version whenever a run sees a new update timestamp.

    Supports point-in-time lookups of names, home stores and roles, so it includes inactive employees and those
    assigned to unknown stores.
    """
    return _build_dimension_history(spark, folder, run_times, DIM_EMPLOYEES)


def dim_customers_history(
    spark: SparkSession, folder: str, run_times: RunTimes = RUN_TIMES
) -> DataFrame:
    """Build the history of customer names, adding a version on each run for every customer in the wide table.

    The wide table only includes customers with a sold order line. If a customer drops out of it, their last version
    stays open.
    """
    return _build_dimension_history(spark, folder, run_times, DIM_CUSTOMERS)


def dim_orders_history(
    spark: SparkSession, folder: str, run_times: RunTimes = RUN_TIMES
) -> DataFrame:
    """Build the history of order headers, adding a version on each run for every order in the wide table.

    Each version records the order as of that run. Unmatched customer, store and employee references are null.
    """
    return _build_dimension_history(spark, folder, run_times, DIM_ORDERS)


def dim_customers_changed_only(
    spark: SparkSession, folder: str, run_times: RunTimes = RUN_TIMES
) -> DataFrame:
    """Build the history of all customers, adding a version only when a run detects a name, email or tier change.

    Source update timestamps are ignored, so changes that do not advance them are still captured.
    """
    dimension = DIM_CUSTOMER_PROFILES
    history_df = history_table(
        _replay_snapshots(spark, folder, run_times, [dimension]), dimension.name
    ).read()
    return history_df.select(
        dimension.key, "version_no", *dimension.attributes, "valid_from", "valid_to"
    )


def dim_history_backfill(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill ``order_history`` from the full change feed, including the changes between snapshots.

    Rows with the same key and timestamp are deduplicated to the last arrival, and unchanged rows add no version.
    Overwrites any existing history in ``warehouse``, which defaults to a scratch warehouse.
    """
    tracked_columns = [name for name in ORDERS.attributes if name != ORDERS.cursor]
    changes_df = ChangeFeed(spark, folder).versions(ORDERS)
    history_df = build_history_from_changes(
        changes_df, ORDERS.key, ORDERS.cursor, VISIBLE_AT, tracked_columns
    )
    table = history_table(warehouse or scratch_warehouse(spark), "order_history")
    table.overwrite(
        history_df.select(
            ORDERS.key, "version_no", *tracked_columns, "valid_from", "valid_to"
        )
    )
    return table.read()


def fact_dimension_keys(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes = RUN_TIMES,
    extend_first: bool = False,
) -> DataFrame:
    """Look up each sold line's customer, store, employee and product surrogate keys as of its order date.

    These keys let reports join the fact table to the dimension histories without duplicating lines. A key is null if
    the line predates the history, unless ``extend_first`` is set to fall back to the first version.
    """
    order_dims = [DIM_CUSTOMERS, DIM_STORES, DIM_EMPLOYEES]
    warehouse = _replay_snapshots(spark, folder, run_times, [*order_dims, DIM_PRODUCTS])
    sales = Sales(ChangeFeed(spark, folder).at(run_times[-1]))
    orders_df = materialize(
        sales.valid(ORDERS).select(
            "order_id", "order_date", *(dim.key for dim in order_dims)
        )
    )
    lines_df = sales.valid(ORDER_ITEMS).join(
        orders_df.select("order_id", "order_date"), "order_id"
    )
    lines_df = with_version_ids(
        lines_df, "order_date", warehouse, [DIM_PRODUCTS], extend_first
    )
    # Surrogate keys are long and do not compress, so add the order-level keys after the lines' last shuffle.
    orders_df = with_version_ids(
        orders_df, "order_date", warehouse, order_dims, extend_first
    )
    lines_df = orders_df.join(lines_df.drop("order_date"), "order_id")
    return lines_df.select(
        "order_item_id",
        "order_date",
        *(name for name in lines_df.columns if name.endswith("_scd_id"))
    )


def _build_dimension_history(
    spark: SparkSession, folder: str, run_times: RunTimes, dimension: Dimension
) -> DataFrame:
    history_df = history_table(
        _replay_snapshots(spark, folder, run_times, [dimension]), dimension.name
    ).read()
    return history_df.select(
        dimension.key, *dimension.attributes, "scd_id", "valid_from", "valid_to"
    )


def _replay_snapshots(
    spark: SparkSession,
    folder: str,
    run_times: RunTimes,
    dimensions: Sequence[Dimension],
) -> Warehouse:
    feed = ChangeFeed(spark, folder)
    warehouse = scratch_warehouse(spark)
    for run_at in run_times:
        snapshot_dimensions(
            warehouse,
            build_dimension_sources(feed.at(run_at), dimensions),
            run_at,
            dimensions,
        )
    return warehouse
