"""Join helpers that handle skewed keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import OrderedGroups, apply_to_ordered_groups
from tillhouse.scratch import materialize, materialize_with_count

MAX_COMPARISONS = 32


def enable_skew_split(df: DataFrame, key: str) -> DataFrame:
    """Hide the partitioning of ``df`` by ``key`` from the planner so that Spark can split a hot key in a join.

    Adaptive query execution (AQE) splits a skewed join only if both inputs have their own shuffle and no
    downstream operator relies on the join's partitioning. Call this between a join and an aggregation on the same
    key, in either order. The key is recomputed without changing its value.
    """
    return df.withColumn(key, F.expr(f"greatest(`{key}`, `{key}`)"))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def select_distinct_keys(
    df: DataFrame, column: str, output_col: str | None = None
) -> DataFrame:
    """Select the distinct values of ``column`` as ``output_col``, for use in a semi or anti join."""
    output_col = output_col or column
    return enable_skew_split(
        df.selectExpr(f"`{column}` AS `{output_col}`").distinct(), output_col
    )


def with_membership_flag(
    df: DataFrame, column: str, members: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, true where ``column`` occurs in the single-column ``members``. Nulls never match."""
    member_keys = select_distinct_keys(members, members.columns[0], "_member")
    joined = df.join(member_keys, F.expr(f"`{column}` = _member"), "left")
    return joined.withColumn(output_col, F.expr("_member IS NOT NULL")).drop("_member")


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    timestamp_col: str,
    columns: Mapping[str, str],
    *,
    extend_first: bool = False,
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Left join each fact to the version of its ``key`` that was valid at ``timestamp_col``.

    ``history`` must have non-overlapping intervals from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
    ``columns`` maps output names to history columns. With ``extend_first``, a key's first version also covers all
    earlier timestamps, which is useful when the facts predate the history.

    Joining on the key alone compares each fact with every version of its key. For keys with more than
    ``max_comparisons`` versions, a time-ordered pass first finds the single candidate version for each timestamp.
    """
    output_exprs = [
        f"`{source_col}` AS `{output_col}`"
        for output_col, source_col in columns.items()
    ]
    versions = history.selectExpr(
        f"`{key}` AS _key", "valid_from AS _from", "valid_to AS _to", *output_exprs
    )
    is_hot_key = F.expr(f"count(*) > {max_comparisons} AS _long")
    key_stats = versions.groupBy("_key").agg(is_hot_key, F.expr("min(_from) AS _born"))
    hot_keys, hot_key_count = materialize_with_count(key_stats.filter("_long"))
    if extend_first:
        versions = versions.join(
            enable_skew_split(key_stats, "_key"), "_key"
        ).withColumn("_from", F.expr("nullif(_from, _born)"))
        # Spark overestimates join output size and would otherwise shuffle all facts, even for a small history.
        versions = materialize(versions) if is_broadcastable(history) else versions
    elif hot_key_count:
        versions = versions.join(hot_keys, "_key", "left")

    prepared_facts = facts.withColumn("_at", F.col(timestamp_col))
    condition = f"`{key}` = _key AND _at IS NOT NULL AND (_from IS NULL OR _from <= _at) AND (_to IS NULL OR _at < _to)"
    if hot_key_count:
        fact_times = facts.selectExpr(
            f"`{key}` AS _key", f"`{timestamp_col}` AS _at"
        ).join(hot_keys, "_key", "left_semi")
        version_starts = versions.filter("_long").selectExpr(
            "_key", "_from AS _at", "_from AS _start"
        )
        prepared_facts = prepared_facts.join(
            _find_as_of_starts(fact_times, version_starts).withColumnRenamed(
                "_key", key
            ),
            [key, "_at"],
            "left",
        )
        condition += " AND _start <=> IF(_long, _from, NULL)"
    return prepared_facts.join(
        enable_skew_split(versions, "_key"), F.expr(condition), "left"
    ).select(*facts.columns, *columns)


def _find_as_of_starts(fact_times: DataFrame, version_starts: DataFrame) -> DataFrame:
    """For each distinct ``_key`` and ``_at``, find the key's latest ``_start`` at or before ``_at``."""

    def forward_fill_start(groups: OrderedGroups, df: DataFrame) -> DataFrame:
        with_previous_start = groups.greatest_before(df, "_earlier", F.col("_start"))
        return with_previous_start.selectExpr(
            "_key", "_at", "coalesce(_start, _earlier) AS _start"
        )

    combined = version_starts.unionByName(fact_times, allowMissingColumns=True).filter(
        "_at IS NOT NULL"
    )
    events = materialize(
        combined.groupBy("_key", "_at").agg(F.max("_start").alias("_start"))
    )
    return enable_skew_split(
        apply_to_ordered_groups(events, ["_key"], "_at", forward_fill_start), "_key"
    )
