"""Run the refresh's data quality gates against the source without building a warehouse."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import LATEST_RUN, PREVIOUS_RUN
from tillhouse.model import OPERATIONAL_TABLES, REVIEWS
from tillhouse.operators.checks import run_checks
from tillhouse.plans.fact import FACT_TABLE
from tillhouse.plans.freshness import (
    DAILY_FRESHNESS_POLICIES,
    Freshness,
    get_latest_load_times,
)
from tillhouse.plans.gates import FACT_CHECKS, STAGING_CHECKS, WIDE_TABLE_CHECKS
from tillhouse.plans.staging import build_cleaned_tables
from tillhouse.plans.wide import ORDER_LINES, WIDE_TABLE, wide_rows
from tillhouse.scratch import materialize
from tillhouse.session import map_concurrently, create_small_dataframe
from tillhouse.sources import ChangeFeed, open_source

CHECK_TIMES = tuple(LATEST_RUN + timedelta(days=days) for days in range(4))
ALL_SOURCES_FRESHNESS = DAILY_FRESHNESS_POLICIES | {
    REVIEWS.name: Freshness(REVIEWS.cursor)
}


def source_freshness(
    spark: SparkSession,
    folder: str,
    check_times: Sequence[datetime] = CHECK_TIMES,
    policies: Mapping[str, Freshness] = ALL_SOURCES_FRESHNESS,
) -> DataFrame:
    """Return the age and freshness status of each source at each check time, assuming no new data arrives.

    A warning or error means that a feed has stalled and downstream reports would be stale. A source that has never
    delivered data is reported as an error.
    """
    source = open_source(spark, folder)
    tables = {
        t.name: source.rows(t)
        for t in (*OPERATIONAL_TABLES, REVIEWS)
        if t.name in policies
    }
    rows = [
        (
            now,
            name,
            loaded_at,
            loaded_at and (now - loaded_at) // timedelta(seconds=1),
            policies[name].status(loaded_at, now),
        )
        for name, loaded_at in get_latest_load_times(policies, tables).items()
        for now in check_times
    ]
    return create_small_dataframe(
        spark,
        rows,
        "checked_at timestamp_ntz, table_name string, newest timestamp_ntz, age_seconds bigint, status string",
    )


def staging_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the staging checks on the valid current rows and return the result of each.

    The checks cover keys, emails, prices, quantities and foreign keys. All checks run even if some fail.
    """
    tables = build_cleaned_tables(open_source(spark, folder))

    def materialize_checked_columns(name: str) -> tuple[str, DataFrame]:
        return name, materialize(
            tables[name].select(
                sorted({check.column for check in STAGING_CHECKS[name]})
            )
        )

    # Several checks read each table, so materialize it to avoid recomputing its current rows.
    return run_checks(
        STAGING_CHECKS,
        dict(map_concurrently(spark, materialize_checked_columns, tables)),
    )


def wide_table_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide table from the current rows and return the result of each of its checks.

    The checks detect join fan-out and lines with no matching customer or product.
    """
    spec = ORDER_LINES.select(
        *(check.column for check in WIDE_TABLE_CHECKS[WIDE_TABLE])
    )
    return run_checks(
        WIDE_TABLE_CHECKS, {WIDE_TABLE: wide_rows(open_source(spark, folder), spec)}
    ).drop("table_name")


def fact_checks(
    spark: SparkSession,
    folder: str,
    stored_at: datetime = PREVIOUS_RUN,
    checked_at: datetime = LATEST_RUN,
) -> DataFrame:
    """Check the fact table as of ``stored_at`` against the wide table as of the later ``checked_at``.

    Fact rows are never deleted, so they can reference customers that are no longer in the wide table.
    """
    feed = ChangeFeed(spark, folder)
    fact_spec = ORDER_LINES.select(*(check.column for check in FACT_CHECKS[FACT_TABLE]))
    tables = {
        FACT_TABLE: materialize(wide_rows(feed.at(stored_at), fact_spec)),
        WIDE_TABLE: wide_rows(feed.at(checked_at), ORDER_LINES.select("customer_id")),
    }
    return run_checks(FACT_CHECKS, tables).drop("table_name")
