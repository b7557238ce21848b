"""Deduplication helpers that keep one row version per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_first_per_key(
    df: DataFrame, keys: Sequence[Column | str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``.

    Spark plans this as a window group limit on both sides of the shuffle, so each task shuffles at most one row
    per key, regardless of how many it reads.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], timestamp_col: str
) -> DataFrame:
    """Return the latest row for each key by ``timestamp_col``."""
    return get_first_per_key(df, keys, F.desc(timestamp_col))
