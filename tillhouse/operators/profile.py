"""Column-level data profiling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillhouse.functions.hashing import hash_bucket
from tillhouse.scratch import materialize

_BUCKET_BITS = 14
_DOUBLE_PRECISION_DIGITS = 15


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact row, null and distinct counts, computed in a single pass.

    String columns also get a count of blank (empty or all-space) values and their maximum length.
    """
    profiles = []
    for field in df.schema:
        column = f"`{field.name}`"
        is_string = isinstance(field.dataType, StringType)
        blank_count = f"count_if(trim({column}) = '')" if is_string else "bigint(NULL)"
        max_length = f"max(length({column}))" if is_string else "int(NULL)"
        profiles.append(
            f"struct('{field.name}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,"
            f" count(DISTINCT {column}) AS distinct_count, {blank_count} AS blank_count, {max_length} AS max_length)"
        )
    return df.agg(F.expr(f"array({', '.join(profiles)}) AS profiles")).selectExpr(
        "inline(profiles)"
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Find non-null values that occur in at least ``min_fraction`` of the rows. ``columns`` must share one type.

    To avoid shuffling every value, a first pass counts rows in a fixed number of hash buckets. A frequent value
    always falls in a frequent bucket, and each column has at most ``1 / min_fraction`` such buckets. A second
    pass counts only the values in those buckets. There are no false negatives, and the counts are exact.
    """
    row_count = df.count()
    is_frequent = f"occurrences >= {row_count} * {min_fraction}"
    values = df.unpivot([], list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    values = values.withColumn("bucket", hash_bucket("value", bits=_BUCKET_BITS))
    occurrences = F.expr("count(*) AS occurrences")
    frequent_buckets = (
        values.groupBy("column_name", "bucket")
        .agg(occurrences)
        .filter(is_frequent)
        .collect()
    )
    candidates = values.filter(
        F.col("bucket").isin([row.bucket for row in frequent_buckets])
    )
    frequent_values = (
        candidates.groupBy("column_name", "value").agg(occurrences).filter(is_frequent)
    )
    return frequent_values.selectExpr("*", f"bigint({row_count}) AS table_rows")


def approx_decimal_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    quantiles: Mapping[str, float],
    accuracy: int,
) -> DataFrame:
    """Return each group's row count and approximate ``quantiles``, each of which is an actual value in the group.

    Spark's quantile sketch stores doubles, which lose precision for very large decimals. Estimates of that
    magnitude are mapped back to an original decimal value.
    """
    df = materialize(df.select(group_col, value_col))
    decimal_type = df.schema[value_col].dataType
    estimates = F.percentile_approx(
        F.col(value_col).cast("double"), list(quantiles.values()), accuracy
    )
    result = df.groupBy(group_col).agg(
        F.expr("count(*) AS rows"), estimates.alias("_estimates")
    )
    large_values = (
        df.filter(
            f"abs(`{value_col}`) >= {10 ** (_DOUBLE_PRECISION_DIGITS - decimal_type.scale)}"
        )
        .groupBy(
            F.expr(f"`{group_col}` AS _group"),
            F.expr(f"double(`{value_col}`) AS _estimate"),
        )
        .agg(F.expr(f"min(`{value_col}`) AS _exact"))
    )
    for i, name in enumerate(quantiles):
        result = (
            result.join(
                large_values,
                F.expr(f"`{group_col}` <=> _group AND _estimates[{i}] = _estimate"),
                "left",
            )
            .selectExpr(
                "*",
                f"coalesce(_exact, try_cast(_estimates[{i}] AS {decimal_type.simpleString()})) AS `{name}`",
            )
            .drop(*large_values.columns)
        )
    return result.drop("_estimates")
