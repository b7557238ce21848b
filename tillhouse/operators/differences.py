"""Row-level comparison of two DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import null_safe_equal


def diff_rows(
    old: DataFrame, new: DataFrame, key: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Return the changes from ``old`` to ``new``. In both inputs, ``key`` must be unique and non-null.

    The result has one row per changed key. ``action`` is ``insert``, ``delete``, or ``update`` if any of
    ``compare_columns`` changed. The structs ``old`` and ``new`` hold the two rows, with null for a missing side.
    """
    before = old.selectExpr(f"`{key}`", "struct(*) AS old")
    after = new.selectExpr(f"`{key}`", "struct(*) AS new")
    action = (
        F.when(F.expr(f"old.`{key}` IS NULL"), "insert")
        .when(F.expr(f"new.`{key}` IS NULL"), "delete")
        .when(~null_safe_equal("old", "new", compare_columns), "update")
    )
    return (
        before.join(after, key, "full")
        .withColumn("action", action)
        .filter("action IS NOT NULL")
    )


def count_differing_rows(left: DataFrame, right: DataFrame) -> int:
    """Count the rows in the symmetric difference of two DataFrames, including duplicates and comparing all columns."""
    signed_rows = left.withColumn("_side", F.lit(1)).unionByName(
        right.withColumn("_side", F.lit(-1))
    )
    count_diffs = signed_rows.groupBy(*left.columns).agg(
        F.expr("abs(sum(_side)) AS surplus")
    )
    return count_diffs.agg(F.sum("surplus")).first()[0] or 0
