"""Source data profiling, used to choose quality checks, size the lookback window and identify skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import truncate_to_month, floor_seconds
from tillhouse.model import OPERATIONAL_TABLES, ORDER_ITEMS, ORDERS, SourceTable
from tillhouse.operators.ordering import apply_to_ordered_groups
from tillhouse.operators.profile import find_frequent_values, profile_columns
from tillhouse.session import map_concurrently, union_all
from tillhouse.sources import open_source
from tillhouse.sources.feed import VISIBLE_AT, ChangeFeed

SKEW_CANDIDATE_KEYS = {
    ORDER_ITEMS: ["product_id"],
    ORDERS: ["customer_id", "store_id", "employee_id"],
}


def source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the current rows: null, distinct and blank counts, and maximum length.

    Columns with no nulls or only distinct values are candidates for not-null or uniqueness checks.
    """
    source = open_source(spark, folder)
    return union_all(
        profile_columns(source.rows(table)).selectExpr(
            f"'{table.name}' AS table_name", "*"
        )
        for table in OPERATIONAL_TABLES
    )


def cursor_reliability(
    spark: SparkSession, folder: str, lag_hours: Sequence[int] = (1, 24, 72)
) -> DataFrame:
    """Report arrival lag behind the cursor timestamp and how often the cursor failed to advance, by table and month.

    A lookback window catches late-arriving versions whose lag falls within it. It cannot catch an update that
    keeps an old cursor value.
    """
    feed = ChangeFeed(spark, folder)
    changes = union_all(
        feed.versions(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS id",
            f"{table.cursor} AS stamp",
            VISIBLE_AT,
        )
        for table in OPERATIONAL_TABLES
    )
    versions = apply_to_ordered_groups(
        changes,
        ["id", "table_name"],
        VISIBLE_AT,
        lambda groups, df: groups.previous(
            df.distinct(), "previous_stamp", F.col("stamp")
        ),
    )
    return (
        versions.withColumn("lag", F.expr(f"{VISIBLE_AT} - stamp"))
        .groupBy("table_name", truncate_to_month(VISIBLE_AT).alias("visible_month"))
        .agg(
            F.expr("count(*) AS versions"),
            F.expr("count_if(stamp = previous_stamp) AS not_advanced"),
            F.expr("count_if(stamp < previous_stamp) AS moved_back"),
            *(
                F.expr(f"count_if(lag > INTERVAL {hours} HOURS) AS over_{hours}h")
                for hours in lag_hours
            ),
            floor_seconds(F.max("lag")).alias("max_lag_seconds"),
        )
    )


def approx_hot_keys(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Find product, customer, store and employee ids that occur in at least ``share`` of a table's change records.

    These hot keys cause skew in joins and aggregations. Despite its name, ``estimated_rows`` is an exact count.
    """
    feed = ChangeFeed(spark, folder)

    def find_hot_keys(table: SourceTable) -> DataFrame:
        return find_frequent_values(
            feed.versions(table), SKEW_CANDIDATE_KEYS[table], share
        ).selectExpr(
            f"'{table.name}' AS table_name",
            "column_name",
            "value AS hot_id",
            "occurrences AS estimated_rows",
            "table_rows",
        )

    return union_all(map_concurrently(spark, find_hot_keys, SKEW_CANDIDATE_KEYS))
