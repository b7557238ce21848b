"""Look up a batch's keys in a much larger table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import is_broadcastable

_MAX_RANGES = 16
_BLOCK_BITS = 6
_MAX_BLOCKS = 1_000_000


def median_id_sql(df: DataFrame, key_columns: Sequence[str]) -> str:
    """Return SQL for the first key column's approximate median (null unless int/bigint), for :func:`filter_by_keys`."""
    return (
        f"percentile_approx(`{key_columns[0]}`, 0.5, 10)"
        if dict(df.dtypes)[key_columns[0]] in ("int", "bigint")
        else "min(NULL)"
    )


def filter_by_keys(df: DataFrame, keys: DataFrame, median: int | None) -> DataFrame:
    """Semi-join ``df`` to the distinct ``keys`` on all key columns, using null-safe equality."""
    join_operators = dict.fromkeys(keys.columns, "<=>")
    if median is not None:
        column = keys.columns[0]
        ranges, has_null, block_count = _compute_covering_ranges(keys, column, median)
        predicates = [
            f"`{column}` >= {low} AND `{column}` <= {high}" for low, high in ranges
        ]
        # This filter is pushed down, so Parquet statistics can skip files and pages outside the id ranges.
        df = df.filter(" OR ".join(predicates + [f"`{column}` IS NULL"] * has_null))
        join_operators[column] = "<=>" if has_null else "="
        if block_count <= _MAX_BLOCKS and not is_broadcastable(keys):
            # Outliers can widen the ranges to most of the table, so pre-filter by id block to reduce the shuffle.
            key_blocks = F.broadcast(
                keys.selectExpr(f"{_block(column)} AS _block").distinct()
            )
            df = df.join(
                key_blocks,
                F.expr(f"{_block(column)} {join_operators[column]} _block"),
                "left_semi",
            )
    join_condition = " AND ".join(
        f"stored.`{name}` {operator} wanted.`{name}`"
        for name, operator in join_operators.items()
    )
    return df.alias("stored").join(
        keys.alias("wanted"), F.expr(join_condition), "left_semi"
    )


def _block(column: str) -> str:
    return f"shiftright(`{column}`, {_BLOCK_BITS})"


def _compute_covering_ranges(
    keys: DataFrame, column: str, median: int
) -> tuple[list[tuple[int, int]], bool, int]:
    """Return ranges covering all ids in ``column``, whether any id is null, and the approximate block count.

    Batch ids are mostly clustered, with a few outliers. Bucketing them by log distance from the median yields at
    most a few hundred ranges. The closest are then merged until no more than ``_MAX_RANGES`` remain.
    """
    buckets = keys.groupBy(F.expr(f"floor(4 * asinh(double(`{column}`) - {median}))"))
    block_count = F.expr(f"approx_count_distinct({_block(column)}, 0.1) AS blocks")
    bucket_stats = buckets.agg(
        F.expr(f"min(`{column}`)"), F.expr(f"max(`{column}`)"), block_count
    ).collect()
    ranges = sorted(
        (low, high) for bucket, low, high, _ in bucket_stats if bucket is not None
    )
    has_null = len(ranges) < len(bucket_stats)
    while len(ranges) > _MAX_RANGES:
        merge_index = min(
            range(1, len(ranges)), key=lambda i: ranges[i][0] - ranges[i - 1][1]
        )
        ranges[merge_index - 1 : merge_index + 1] = [
            (ranges[merge_index - 1][0], ranges[merge_index][1])
        ]
    return ranges, has_null, sum(row.blocks for row in bucket_stats)
