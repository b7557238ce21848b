"""Extraction and ingestion into the bronze layer."""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import FIRST_RUN, RUN_TIMES
from tillhouse.model import ORDER_ITEMS, ORDERS
from tillhouse.plans.ingest import NO_LOOKBACK, extract_in_order, ingest
from tillhouse.session import create_small_dataframe
from tillhouse.sources import ChangeFeed, open_source
from tillhouse.warehouse import Layer, scratch_warehouse


def cdc_ingest(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Ingest all tables at each run time and report each table's cursor positions and row counts.

    The counts show how large the nightly batches would be. Runs with no new data are also reported.
    """
    return _replay_ingest(spark, folder, run_times, NO_LOOKBACK).select(
        "run_at",
        "table_name",
        "cursor_before",
        "cursor_after",
        "inserted",
        "updated",
        "bronze_rows",
    )


def cdc_ingest_lookback(
    spark: SparkSession,
    folder: str,
    run_times: Sequence[datetime] = RUN_TIMES,
    lookback: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Ingest with a lookback window before each cursor and report late-arriving rows recovered and rows reread.

    Use this to tune ``lookback``: ``recovered`` measures the benefit and ``unchanged`` measures the overhead.
    """
    return _replay_ingest(spark, folder, run_times, lookback).selectExpr(
        "run_at",
        "table_name",
        "inserted",
        "updated AS changed",
        "unchanged",
        "recovered",
        "bronze_rows",
    )


def bronze_upsert_orders(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Upsert a batch of changes at each run time and return the bronze orders. Batch sizes are logged.

    An update overwrites every column of the existing order, even where the new value is null.
    """
    feed = ChangeFeed(spark, folder)
    warehouse = scratch_warehouse(spark)
    for run_at in run_times:
        ingest(feed.at(run_at), warehouse, [ORDERS])
    return warehouse.copy_of(Layer.BRONZE, ORDERS).read()


def extract_incremental_ordered(
    spark: SparkSession, folder: str, cursor: datetime = FIRST_RUN
) -> DataFrame:
    """Extract the order lines updated strictly after ``cursor``, numbered in timestamp order.

    Intended for consumers that apply changes sequentially. Invalid lines are included.
    """
    return extract_in_order(open_source(spark, folder), ORDER_ITEMS, cursor)


def _replay_ingest(
    spark: SparkSession, folder: str, run_times: Sequence[datetime], lookback: timedelta
) -> DataFrame:
    feed = ChangeFeed(spark, folder)
    warehouse = scratch_warehouse(spark)
    rows = [
        (run_at, *astuple(table_result))
        for run_at in run_times
        for table_result in ingest(feed.at(run_at), warehouse, lookback=lookback).tables
    ]
    return create_small_dataframe(
        spark,
        rows,
        "run_at timestamp_ntz, table_name string, cursor_before timestamp_ntz, cursor_after timestamp_ntz,"
        " bronze_rows bigint, inserted bigint, updated bigint, unchanged bigint, recovered bigint",
    )
