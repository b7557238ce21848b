"""Reports built from row version history in the change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import trim_lower_ascii
from tillhouse.functions.times import floor_seconds
from tillhouse.model import CUSTOMERS, ORDERS
from tillhouse.operators.ordering import apply_to_ordered_groups
from tillhouse.sources.feed import VISIBLE_AT, ChangeFeed

AUDITED_FIELDS = ("first_name", "last_name", "email", "phone", "loyalty_tier")
MILESTONES = ("placed", "packed", "fulfilled", "voided", "refunded")


def customer_change_log(
    spark: SparkSession, folder: str, fields: Sequence[str] = AUDITED_FIELDS
) -> DataFrame:
    """Return an audit trail with one row per changed field between consecutive versions of a customer.

    Only ``fields`` are compared, in visibility order. Changes to or from null, in case or in whitespace all count.
    """
    versions_df = (
        ChangeFeed(spark, folder)
        .versions(CUSTOMERS)
        .select("customer_id", VISIBLE_AT, "updated_at", *fields)
    )
    lagged_df = apply_to_ordered_groups(
        versions_df,
        ["customer_id"],
        VISIBLE_AT,
        lambda by_customer, df: by_customer.previous(
            df.distinct(), "before", F.struct(*fields)
        ),
    )
    change_structs = ", ".join(
        f"struct('{name}' AS column_name, string(before.{name}) AS old_value, string({name}) AS new_value)"
        for name in fields
    )
    return (
        lagged_df.filter("before IS NOT NULL")
        .selectExpr(
            "customer_id", VISIBLE_AT, f"inline(array({change_structs}))", "updated_at"
        )
        .filter("NOT old_value <=> new_value")
    )


def order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's first timestamp per status, version count, current status and time to fulfilment.

    Reads every version because snapshots miss statuses that last less than a day. Status matching is case-insensitive.
    """
    return (
        ChangeFeed(spark, folder)
        .versions(ORDERS)
        .withColumn("status", trim_lower_ascii("order_status"))
        .groupBy("order_id")
        .agg(
            *(
                F.expr(f"min(IF(status = '{status}', updated_at, NULL)) AS {status}_at")
                for status in MILESTONES
            ),
            F.expr(f"count(DISTINCT {VISIBLE_AT}) AS versions"),
            F.expr(f"max_by(order_status, {VISIBLE_AT}) AS current_status"),
        )
        .withColumn(
            "seconds_to_fulfil", floor_seconds(F.expr("fulfilled_at - placed_at"))
        )
    )
