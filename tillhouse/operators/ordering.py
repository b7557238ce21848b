"""Window functions for groups, or whole tables, that are too large for one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import localcontext
from math import ceil, inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from tillhouse.functions.hashing import hash_bucket
from tillhouse.scratch import materialize
from tillhouse.session import create_small_dataframe

SLICE_ROWS = 10_000
_MAX_SLICES = 20_000
_BUCKET_BITS = 16
_MAX_DECIMAL_PRECISION = 38
_SLICE = "_slice"
_FIRST = "_first_in_slice"
_LAST = "_last_in_slice"
_CARRY = "_carry"


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations partitioned by ``keys`` and sorted by ``order``, a non-null numeric or timestamp column.

    Without ``cuts``, each method uses a single standard window. With ``cuts``, each group is split at those values
    of ``order`` into slices that run in separate tasks, and only boundary rows are combined across slices.
    Results do not depend on the split points, which :func:`apply_to_ordered_groups` chooses.
    """

    keys: Sequence[str]
    order: str
    cuts: Sequence[float] = ()

    def previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the previous row's ``value`` (lag) as ``output_col``. The ordering must have no ties."""
        return self._shifted(df, output_col, value, F.lag, _FIRST)

    def following(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the next row's ``value`` (lead) as ``output_col``. The ordering must have no ties."""
        return self._shifted(df, output_col, value, F.lead, _LAST)

    def rank(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's 1-based rank within its group as ``output_col``, with gaps after ties."""
        if not self.cuts:
            return df.withColumn(
                output_col, F.rank().over(self._window()).cast("bigint")
            )
        with_carry = self._with_carry(df, F.lit(1), F.sum)
        rank = F.rank().over(self._window(_SLICE)) + F.coalesce(_CARRY, F.lit(0))
        return with_carry.withColumn(output_col, rank).drop(_SLICE, _CARRY)

    def greatest_before(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the maximum ``value`` over the preceding rows as ``output_col``. The ordering must have no ties."""
        preceding_frame = (Window.unboundedPreceding, -1)
        if not self.cuts:
            return df.withColumn(
                output_col,
                F.max(value).over(self._window().rowsBetween(*preceding_frame)),
            )
        with_carry = self._with_carry(df, value, F.max)
        slice_max = F.max(value).over(
            self._window(_SLICE).rowsBetween(*preceding_frame)
        )
        return with_carry.withColumn(output_col, F.greatest(slice_max, _CARRY)).drop(
            _SLICE, _CARRY
        )

    def _window(self, *extra_keys: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(self.order)

    def _gathering(self, condition: Column) -> WindowSpec:
        """Return a window that partitions rows matching ``condition`` by group, and the rest by group and slice."""
        return self._window(F.when(~condition, F.col(_SLICE)))

    def _sliced(self, df: DataFrame) -> DataFrame:
        bucketizer = Bucketizer(
            splits=[-inf, *self.cuts, inf], inputCol="_number", outputCol=_SLICE
        )
        return bucketizer.transform(
            df.select("*", _to_sortable_double(df, self.order))
        ).drop("_number")

    def _shifted(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        shift_fn: Callable,
        boundary_col: str,
    ) -> DataFrame:
        if not self.cuts:
            return df.withColumn(output_col, shift_fn(value).over(self._window()))
        slice_window = self._window(_SLICE)
        flagged = self._sliced(df).withColumns(
            {
                output_col: shift_fn(value).over(slice_window),
                _FIRST: F.lag(self.order).over(slice_window).isNull(),
                _LAST: F.lead(self.order).over(slice_window).isNull(),
            }
        )
        cross_slice_value = shift_fn(value).over(
            self._gathering(F.col(_FIRST) | F.col(_LAST))
        )
        shifted = flagged.withColumn(
            output_col,
            F.when(F.col(boundary_col), cross_slice_value).otherwise(F.col(output_col)),
        )
        return shifted.drop(_SLICE, _FIRST, _LAST)

    def _with_carry(self, df: DataFrame, value: Column, agg_fn: Callable) -> DataFrame:
        """Add a carry column holding ``agg_fn(value)`` over the preceding slices of each row's group."""
        slice_window = self._window(_SLICE).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        preceding_slices = self._gathering(F.col(_FIRST)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        is_first = F.row_number().over(self._window(_SLICE)) == 1
        return (
            self._sliced(df)
            .withColumns({_CARRY: agg_fn(value).over(slice_window), _FIRST: is_first})
            .withColumn(
                _CARRY, F.when(F.col(_FIRST), agg_fn(_CARRY).over(preceding_slices))
            )
            .withColumn(_CARRY, F.max(_CARRY).over(slice_window))
            .drop(_FIRST)
        )


def apply_to_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    transform: Callable[[OrderedGroups, DataFrame], DataFrame],
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Apply ``transform`` to ``df``, splitting skewed groups. ``transform`` must process each group independently.

    Groups that exceed ``slice_rows`` rows and are large relative to the rest of the table are processed in slices.
    All other groups are processed separately with standard windows. Skew is detected by counting rows in a fixed
    number of hash buckets, which needs only a minimal shuffle.
    """
    bucket = hash_bucket(*keys, bits=_BUCKET_BITS)
    bucket_sizes = dict(
        df.groupBy(bucket).count().filter(f"count > {slice_rows}").collect()
    )
    baseline_size = sum(bucket_sizes.values()) / 2**_BUCKET_BITS
    skewed_buckets = {
        bucket_id: size
        for bucket_id, size in bucket_sizes.items()
        if size > slice_rows + 2 * baseline_size
    }
    if not skewed_buckets:
        return transform(OrderedGroups(keys, order_col), df)

    skewed_df = df.filter(bucket.isin(*skewed_buckets))
    non_skewed_df = df.filter(~bucket.isin(*skewed_buckets))
    num_slices = min(ceil(sum(skewed_buckets.values()) / slice_rows), _MAX_SLICES)
    probabilities = [i / num_slices for i in range(1, num_slices)]
    split_points = skewed_df.select(_to_sortable_double(df, order_col)).approxQuantile(
        "_number", probabilities, 0.25 / num_slices
    )
    skewed_result = transform(
        OrderedGroups(keys, order_col, sorted(set(split_points))), skewed_df
    )
    return transform(OrderedGroups(keys, order_col), non_skewed_df).unionByName(
        skewed_result
    )


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    running_sum_of: str | None = None,
) -> DataFrame:
    """Add a global 1-based row number as ``output_col``, sorted by ``order_by``, which must have no ties.

    Rows are range partitioned, and each partition is offset by the totals of the preceding partitions. Only those
    totals, one row per partition, are collected and broadcast. ``running_sum_of`` names a non-null column whose
    running sum and grand total are added as ``running_<column>`` and ``total_<column>``.
    """
    # Spark re-estimates range boundaries for each plan, so materialize to keep them stable across both reads.
    id_exprs = (
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _id",
    )
    sorted_df = materialize(df.orderBy(*order_by).selectExpr("*", *id_exprs))
    offsets = _compute_range_offsets(
        sorted_df, F.col(running_sum_of) if running_sum_of else F.lit(0)
    )
    numbered = sorted_df.join(F.broadcast(offsets), "_range").withColumn(
        output_col, F.expr("_id + _shift")
    )
    if running_sum_of:
        running_window = (
            Window.partitionBy("_range")
            .orderBy("_id")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        running_sum = F.sum(running_sum_of).over(running_window) + F.col(_CARRY)
        numbered = numbered.withColumns(
            {
                f"running_{running_sum_of}": running_sum,
                f"total_{running_sum_of}": F.col("_total"),
            }
        )
    return numbered.drop("_range", "_id", "_shift", _CARRY, "_total")


def with_quantile_bucket(
    df: DataFrame, value_col: str, key: str, num_buckets: int, output_col: str
) -> DataFrame:
    """Add a bucket from 1 to ``num_buckets``, based on the fraction of rows with a strictly smaller ``value_col``.

    Equal values share a bucket. ``key`` must be unique: it distributes frequent values across tasks while the exact
    bucket boundaries are computed.
    """
    ranked = with_global_row_number(df, [value_col, key], "_position")
    row_count = ranked.count()
    end_positions = (
        [-(-row_count * bucket // num_buckets) for bucket in range(1, num_buckets)]
        if row_count
        else []
    )
    boundary_values = dict(
        ranked.filter(F.col("_position").isin(end_positions))
        .select("_position", value_col)
        .collect()
    )
    exceeds_boundary = [
        (F.col(value_col) > boundary_values[position]).cast("int")
        for position in end_positions
    ]
    return ranked.withColumn(output_col, sum(exceeds_boundary, F.lit(1))).drop(
        "_position"
    )


def _compute_range_offsets(sorted_df: DataFrame, value: Column) -> DataFrame:
    """Return each partition's ID-to-row-number offset, the sum of ``value`` before it, and the grand total."""
    totals = sorted_df.groupBy("_range").agg(
        F.min("_id"), F.count("*"), F.sum(value).alias("sum")
    )
    offsets, position, running_sum = [], 1, 0
    with localcontext(prec=_MAX_DECIMAL_PRECISION):
        for partition_id, first_id, row_count, subtotal in sorted(totals.collect()):
            offsets.append((partition_id, position - first_id, running_sum))
            position += row_count
            running_sum += subtotal
    sum_type = totals.schema["sum"].dataType.simpleString()
    ddl = f"_range int, _shift bigint, {_CARRY} {sum_type}, _total {sum_type}"
    return create_small_dataframe(
        sorted_df.sparkSession, [(*offset, running_sum) for offset in offsets], ddl
    )


def _to_sortable_double(df: DataFrame, column: str) -> Column:
    """Convert ``column`` to a double using a monotonically non-decreasing mapping."""
    value_sql = f"`{column}`"
    if isinstance(df.schema[column].dataType, TimestampNTZType):
        value_sql = (
            f"({value_sql} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '0.000001' SECOND"
        )
    return F.expr(f"double({value_sql}) AS _number")
