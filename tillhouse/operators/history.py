"""SCD Type 2 history tables: one row per version of a key, valid from ``valid_from`` until ``valid_to``.

Intervals are start-inclusive and end-exclusive. The open (current) version of a key has a null ``valid_to``.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import null_safe_equal
from tillhouse.operators.ordering import OrderedGroups, apply_to_ordered_groups
from tillhouse.operators.versions import get_first_per_key, get_latest_per_key

_END_OF_TIME = "TIMESTAMP_NTZ '+200000-01-01'"


def build_initial_versions(
    source: DataFrame, key: str, timestamp_col: str
) -> DataFrame:
    """Return each source row as the first, open version of its key, valid from ``timestamp_col``.

    Rows with a null key or timestamp cannot be versioned and are dropped.
    """
    return source.filter(
        f"`{key}` IS NOT NULL AND `{timestamp_col}` IS NOT NULL"
    ).selectExpr(
        "*",
        f"{_version_id_sql(f'`{key}`', f'`{timestamp_col}`')} AS scd_id",
        "1 AS version_no",
        f"`{timestamp_col}` AS valid_from",
        "CAST(NULL AS timestamp_ntz) AS valid_to",
    )


def _version_id_sql(key_sql: str, timestamp_sql: str) -> str:
    return f"md5(concat_ws('|', string({key_sql}), string({timestamp_sql})))"


def apply_scd2_changes(
    open_versions: DataFrame,
    source: DataFrame,
    key: str,
    timestamp_col: str,
    tracked: Sequence[str] = (),
) -> DataFrame:
    """Merge ``source``, which must have one row per key, into ``open_versions`` using SCD Type 2 rules.

    New keys get an initial version. A row newer than its key's open version closes that version and opens the
    next; if ``tracked`` columns are given, at least one must also have changed. All other versions stay open,
    including those whose key is missing from the source. Closed versions are immutable, so they are not an input.
    """
    candidates = build_initial_versions(source, key, timestamp_col)
    old = open_versions.unionByName(candidates.limit(0), allowMissingColumns=True)
    new = open_versions.limit(0).unionByName(candidates, allowMissingColumns=True)
    # scd_id is about as large as the rest of the row, so derivable IDs are recomputed after the shuffle.
    old = old.withColumn(
        "scd_id", F.expr(f"nullif(scd_id, {_version_id_sql(f'`{key}`', 'valid_from')})")
    )
    old_id = (
        f"coalesce(old.scd_id, {_version_id_sql(f'old.`{key}`', 'old.valid_from')})"
    )
    new_id = _version_id_sql(f"new.`{key}`", f"new.`{timestamp_col}`")
    joined = old.alias("old").join(
        new.alias("new"), F.expr(f"old.`{key}` = new.`{key}`"), "full"
    )

    supersedes = F.expr("new.valid_from > old.valid_from")
    if tracked:
        supersedes &= ~null_safe_equal("old", "new", tracked)

    def build_version_sql(side: str, **overrides: str) -> str:
        fields = (
            f"{overrides.get(name, f'{side}.`{name}`')} AS `{name}`"
            for name in old.columns
        )
        return f"struct({', '.join(fields)})"

    closed_version = build_version_sql("old", scd_id=old_id, valid_to="new.valid_from")
    next_version = build_version_sql(
        "new", scd_id=new_id, version_no="old.version_no + 1"
    )
    versions = (
        F.when(supersedes, F.expr(f"array({closed_version}, {next_version})"))
        .when(
            F.expr(f"old.`{key}` IS NULL"),
            F.expr(f"array({build_version_sql('new', scd_id=new_id)})"),
        )
        .otherwise(F.expr(f"array({build_version_sql('old', scd_id=old_id)})"))
    )
    return joined.select(F.inline(versions))


def build_history_from_changes(
    changes: DataFrame,
    key: str,
    timestamp_col: str,
    arrival_col: str,
    tracked: Sequence[str] = (),
) -> DataFrame:
    """Build an SCD Type 2 history from a full change log, which may have arrived out of order.

    Rows are deduplicated on ``key`` and ``timestamp_col``, keeping the latest by ``arrival_col``. If ``tracked``
    columns are given, rows that change none of them are dropped, and versions are numbered in ``version_no``.
    """

    def build_versions(groups: OrderedGroups, df: DataFrame) -> DataFrame:
        versions = get_latest_per_key(df, [key, timestamp_col], arrival_col)
        if tracked:
            state = F.struct(*tracked)
            changed = groups.previous(versions, "_before", state).filter(
                ~state.eqNullSafe(F.col("_before"))
            )
            versions = groups.rank(changed.drop("_before"), "version_no")
            versions = versions.withColumn("version_no", F.expr("int(version_no)"))
        return groups.following(
            versions.withColumn("valid_from", F.col(timestamp_col)),
            "valid_to",
            F.col(timestamp_col),
        )

    return apply_to_ordered_groups(changes, [key], timestamp_col, build_versions)


def build_monthly_snapshots(
    changes: DataFrame,
    key: str,
    timestamp_col: str,
    arrival_col: str,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Snapshot each key at every month start from ``first_month`` to ``last_month``, with that date in ``as_of``.

    ``month_before`` holds the key's row from the previous month, or null. Only the last change before each month
    start is kept, so the work per key is bounded by the number of months rather than the number of versions.
    """
    baseline_month = f"add_months(DATE '{first_month}', -1)"
    final_month = f"DATE '{last_month}'"
    next_month_start = f"add_months(trunc(date(`{timestamp_col}` - INTERVAL '0.000001' SECOND), 'month'), 1)"
    dated_changes = changes.filter(
        f"`{timestamp_col}` <= TIMESTAMP_NTZ '{last_month}'"
    ).selectExpr("*", f"greatest({next_month_start}, {baseline_month}) AS _since")
    month_window = Window.partitionBy(key).orderBy("_since")
    row_struct = F.struct(*changes.columns)
    states = get_first_per_key(
        dated_changes, [key, "_since"], F.desc(timestamp_col), F.desc(arrival_col)
    ).withColumns(
        {
            "_before": F.lag(row_struct).over(month_window),
            "_next": F.lead("_since").over(month_window),
        }
    )
    months = f"sequence(_since, coalesce(add_months(_next, -1), {final_month}), INTERVAL 1 MONTH)"
    return (
        states.selectExpr("*", f"explode({months}) AS as_of")
        .filter(f"as_of > {baseline_month}")
        .withColumn(
            "month_before",
            F.when(F.expr("as_of = _since"), F.col("_before")).otherwise(row_struct),
        )
        .drop("_since", "_before", "_next")
    )


def find_invalid_intervals(history: DataFrame, key: str) -> DataFrame:
    """Count the total, empty, reversed and overlapping versions of each key that has an invalid interval.

    When sorted by start, an interval overlaps another if and only if it starts before the maximum preceding
    end or ends after the next start. This avoids a self-join.
    """
    overlap_condition = (
        "_proper AND (versions > 1 OR _reach > valid_from OR _next_start < _end)"
    )
    return (
        apply_to_ordered_groups(history, [key], "valid_from", _group_intervals_by_start)
        .groupBy(key)
        .agg(
            F.expr("sum(versions) AS versions"),
            F.expr("sum(empty) AS empty_versions"),
            F.expr("sum(reversed) AS reversed_versions"),
            F.expr(
                f"sum(IF({overlap_condition}, versions, 0)) AS overlapping_versions"
            ),
        )
        .filter("empty_versions + reversed_versions + overlapping_versions > 0")
    )


def _group_intervals_by_start(by_key: OrderedGroups, history: DataFrame) -> DataFrame:
    """Group intervals by start, adding the maximum preceding end and next start among positive-length intervals."""
    has_positive_length = F.expr("valid_to IS NULL OR valid_to > valid_from AS _proper")
    starts = history.groupBy(*by_key.keys, has_positive_length, "valid_from").agg(
        F.expr("count(*) AS versions"),
        F.expr("count_if(valid_to = valid_from) AS empty"),
        F.expr("count_if(valid_to < valid_from) AS reversed"),
        F.expr(f"max(coalesce(valid_to, {_END_OF_TIME})) AS _end"),
    )
    groups = replace(by_key, keys=[*by_key.keys, "_proper"])
    starts = groups.greatest_before(starts, "_reach", F.col("_end"))
    return groups.following(starts, "_next_start", F.col("valid_from"))
