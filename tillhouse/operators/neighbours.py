"""Partitioning by ID range to keep consecutive IDs co-located.

Hash partitioning scatters consecutive IDs, increasingly so as the partition count grows. Keeping ID ranges together
improves shuffle and file compression, and makes downstream partial aggregation more effective.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import hash_bucket
from tillhouse.operators.joins import is_broadcastable

SKEW_THRESHOLD_ROWS = 100_000
_ID_RANGE_BITS = 10
_BUCKET_BITS = 10


def is_integral_column(df: DataFrame, column: str) -> bool:
    """Return whether ``column`` is an int or bigint, and can therefore be bucketed by ID range."""
    return dict(df.dtypes).get(column) in ("int", "bigint")


def id_range_bucket(key: str) -> Column:
    """Return the bucket number shared by a range of consecutive IDs."""
    return F.shiftright(F.col(f"`{key}`"), _ID_RANGE_BITS)


def partition_by_id_range(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by :func:`id_range_bucket`, ahead of a step that groups by that bucket and ``key``.

    Returns ``df`` unchanged if it is broadcastable, the key is not integral, or bucket counts show skew. The
    downstream step then runs its own shuffle and can reduce hot keys on the map side.
    """
    if not is_integral_column(df, key) or is_broadcastable(df):
        return df
    bucket_counts = df.groupBy(
        hash_bucket(id_range_bucket(key), bits=_BUCKET_BITS)
    ).count()
    max_count, total_count = bucket_counts.selectExpr(
        "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
    ).first()
    return (
        df
        if max_count > max(SKEW_THRESHOLD_ROWS, 4 * total_count / 2**_BUCKET_BITS)
        else df.repartition(id_range_bucket(key))
    )
