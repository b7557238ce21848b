"""Report the rows and values that fail data quality checks so they can be fixed at the source."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model import (
    CUSTOMERS,
    OPERATIONAL_TABLES,
    ORDER_ITEMS,
    ORDERS,
    PARENT_TABLES,
    PRODUCTS,
    REVIEWS,
    SourceTable,
)
from tillhouse.operators.checks import (
    AcceptedRange,
    Check,
    NotNull,
    RowCheck,
    Unique,
    positive,
)
from tillhouse.session import union_all
from tillhouse.sources import open_source

NOT_NULL_CHECKS = {
    CUSTOMERS: [NotNull("email")],
    ORDERS: [NotNull("customer_id")],
    ORDER_ITEMS: [NotNull("order_id"), NotNull("product_id")],
}
RANGE_CHECKS = {
    PRODUCTS: [positive("unit_price")],
    ORDER_ITEMS: [positive("quantity"), positive("unit_price")],
    REVIEWS: [AcceptedRange("rating", minimum=1, maximum=5)],
}
UNIQUE_CHECKS = {CUSTOMERS: Unique("email"), REVIEWS: Unique("review_id")}


def check_not_null_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row for each null value in a required column of the current rows.

    Blank strings are not treated as null, and superseded versions are ignored.
    """
    source = open_source(spark, folder)
    return union_all(
        _find_violations(source.rows(table), table, checks).select(
            "table_name", "column_name", "row_id", table.cursor
        )
        for table, checks in NOT_NULL_CHECKS.items()
    )


def check_accepted_range_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row for each out-of-range price, quantity or rating, with the invalid value.

    Nulls pass range checks. Reviews are not deduplicated, so one delivered twice is listed twice.
    """
    source = open_source(spark, folder)
    return union_all(
        _find_violations(source.rows(table), table, checks).selectExpr(
            "table_name",
            "column_name",
            "row_id",
            "CAST(bad_value AS decimal(12,2)) AS bad_value",
        )
        for table, checks in RANGE_CHECKS.items()
    )


def check_unique_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate customer emails and review ids with their occurrence counts.

    Strings are compared exactly. Use ``customer_account_linking`` to find variant spellings of the same email.
    """
    source = open_source(spark, folder)
    return union_all(
        check.violations(source.rows(table)).selectExpr(
            *_label_exprs(table, check),
            f"string({check.column}) AS repeated_value",
            "occurrences",
        )
        for table, check in UNIQUE_CHECKS.items()
    )


def check_relationships_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orphaned values of every foreign key in the model, with the child row count for each.

    Each foreign key has the same name as its parent's primary key, so all keys are unpivoted and checked in a single
    anti join. A table with several foreign keys is still scanned only once.
    """
    source = open_source(spark, folder)
    child_tables = [table for table in (*OPERATIONAL_TABLES, REVIEWS) if table.parents]

    def unpivot_keys(table: SourceTable, columns: Iterable[str]) -> DataFrame:
        return source.rows(table).unpivot(
            F.lit(table.name).alias("table_name"), list(columns), "column_name", "id"
        )

    foreign_keys = union_all(
        unpivot_keys(table, table.parents) for table in child_tables
    ).dropna()
    parent_keys = union_all(unpivot_keys(table, [table.key]) for table in PARENT_TABLES)
    return (
        foreign_keys.groupBy("table_name", "column_name", "id")
        .count()
        .join(parent_keys, ["column_name", "id"], "left_anti")
        .selectExpr(
            "table_name", "column_name", "id AS missing_id", "count AS child_rows"
        )
    )


def _label_exprs(table: SourceTable, check: Check) -> tuple[str, str]:
    return f"'{table.name}' AS table_name", f"'{check.column}' AS column_name"


def _find_violations(
    df: DataFrame, table: SourceTable, checks: Sequence[RowCheck]
) -> DataFrame:
    """Return each row once per check it fails, using a single table scan."""
    result_structs = ", ".join(
        f"struct({', '.join(_label_exprs(table, check))}, string({check.column}) AS bad_value, {check.broken} AS broken)"
        for check in checks
    )
    invalid_df = df.filter(" OR ".join(check.broken for check in checks))
    return invalid_df.selectExpr(
        "*", f"{table.key} AS row_id", f"inline(array({result_structs}))"
    ).filter("broken")
