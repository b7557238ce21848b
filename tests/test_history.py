import re
from datetime import datetime, timedelta
from random import Random

from tests.support import to_multiset, row_traffic
from tillhouse.operators.history import (
    apply_scd2_changes,
    build_initial_versions,
    build_history_from_changes,
    find_invalid_intervals,
)
from tillhouse.operators.ordering import SLICE_ROWS
from tillhouse.plans.dimensions import Dimension, history_table, snapshot_dimensions
from tillhouse.scratch import materialize
from tillhouse.session import create_small_dataframe

T1, T2, T3, T4 = (datetime(2026, month, 1) for month in range(1, 5))
TIMESTAMP_DIMENSION = Dimension("dim_things", "things", "id", ["name"])
CHANGES_ONLY_DIMENSION = Dimension(
    "dim_things", "things", "id", ["name"], stamped_by_run=True, changes_only=True
)


def snapshot(
    warehouse,
    dimension,
    run_at,
    *rows,
    ddl="id int, name string, updated_at timestamp_ntz",
):
    source_df = create_small_dataframe(warehouse.spark, rows, ddl)
    (result,) = snapshot_dimensions(
        warehouse, {dimension.origin: source_df}, run_at, [dimension]
    )
    return result.opened, result.closed


def versions(warehouse):
    return to_multiset(
        history_table(warehouse, "dim_things")
        .read()
        .select("name", "version_no", "valid_from", "valid_to")
    )


def test_only_newer_timestamp_creates_version(warehouse):
    assert snapshot(
        warehouse, TIMESTAMP_DIMENSION, T1, (1, "a", T1), (None, "keyless", T1)
    ) == (1, 0)
    assert snapshot(warehouse, TIMESTAMP_DIMENSION, T2, (1, "a", T2)) == (1, 1)
    assert snapshot(warehouse, TIMESTAMP_DIMENSION, T3, (1, "same stamp", T2)) == (0, 0)
    assert snapshot(warehouse, TIMESTAMP_DIMENSION, T3, (1, "older stamp", T1)) == (
        0,
        0,
    )
    assert snapshot(warehouse, TIMESTAMP_DIMENSION, T4) == (0, 0)
    assert versions(warehouse) == to_multiset([("a", 1, T1, T2), ("a", 2, T2, None)])


def test_change_tracking_ignores_timestamps_and_distinguishes_null_from_empty(
    warehouse,
):
    for run_at, name, updated_at in [
        (T1, None, T1),
        (T2, None, T2),
        (T3, "", T1),
        (T3, "", T1),
        (T4, None, T1),
    ]:
        snapshot(warehouse, CHANGES_ONLY_DIMENSION, run_at, (1, name, updated_at))
    assert versions(warehouse) == to_multiset(
        [(None, 1, T1, T3), ("", 2, T3, T4), (None, 3, T4, None)]
    )


def test_closed_versions_are_never_rewritten(warehouse):
    for timestamp in (T1, T2):
        snapshot(warehouse, TIMESTAMP_DIMENSION, timestamp, (1, "a", timestamp))
    closed_files = history_table(warehouse, "dim_things").read_between(T1).inputFiles()
    snapshot(warehouse, TIMESTAMP_DIMENSION, T3, (1, "a", T2 + timedelta(days=1)))
    assert closed_files and set(closed_files) < set(
        history_table(warehouse, "dim_things").read().inputFiles()
    )


def test_dimension_schema_evolves_with_new_attribute(warehouse):
    snapshot(warehouse, TIMESTAMP_DIMENSION, T1, (1, "a", T1), (2, "b", T1))
    evolved_dimension = Dimension("dim_things", "things", "id", ["name", "size"])
    snapshot(
        warehouse,
        evolved_dimension,
        T2,
        (1, "a", 5, T2),
        ddl="id int, name string, size int, updated_at timestamp_ntz",
    )
    history_df = (
        history_table(warehouse, "dim_things").read().select("id", "size", "valid_to")
    )
    assert to_multiset(history_df) == to_multiset(
        [(1, None, T2), (1, 5, None), (2, None, None)]
    )


def test_builds_history_for_skewed_key_spanning_multiple_slices(spark):
    num_rows = 3 * SLICE_ROWS
    timestamp_expr = f"TIMESTAMP_NTZ '{T1}' + id * INTERVAL 1 SECOND"
    changes_df = spark.range(num_rows).selectExpr(
        "7 AS key", "id DIV 3 % 2 AS state", f"{timestamp_expr} AS at", "id AS arrival"
    )
    history_df = build_history_from_changes(
        changes_df, "key", "at", "arrival", tracked=["state"]
    )
    starts = [T1 + timedelta(seconds=second) for second in range(0, num_rows, 3)] + [
        None
    ]
    expected = ((i + 1, i % 2, starts[i], starts[i + 1]) for i in range(num_rows // 3))
    assert to_multiset(
        history_df.select("version_no", "state", "valid_from", "valid_to")
    ) == to_multiset(expected)


def test_find_invalid_intervals_matches_brute_force(spark):
    rng = Random(3)
    days = [T1 + timedelta(days=n) for n in range(8)]
    rows = [
        (rng.randrange(80), rng.choice(days), rng.choice([None, *days]))
        for _ in range(250)
    ]

    def count_violations(key):
        intervals = [(start, end or datetime.max) for k, start, end in rows if k == key]
        overlap_matrix = [
            [max(a, c) < min(b, d) for c, d in intervals] for a, b in intervals
        ]
        return (
            sum(a == b for a, b in intervals),
            sum(a > b for a, b in intervals),
            sum(sum(overlaps) > 1 for overlaps in overlap_matrix),
        )

    history_df = create_small_dataframe(
        spark, rows, "id int, valid_from timestamp_ntz, valid_to timestamp_ntz"
    )
    expected = [
        (key, sum(row[0] == key for row in rows), *count_violations(key))
        for key in range(80)
        if any(count_violations(key))
    ]
    assert to_multiset(find_invalid_intervals(history_df, "id")) == to_multiset(
        expected
    )


def test_new_version_ids_are_derived_after_the_shuffle(spark, capsys):
    initial_df, changes_df = (
        create_small_dataframe(spark, rows, "id int, at timestamp_ntz")
        for rows in ([(1, T1)], [(1, T2), (2, T2)])
    )
    updated_df = apply_scd2_changes(
        materialize(build_initial_versions(initial_df, "id", "at")),
        changes_df,
        "id",
        "at",
    )
    updated_df.explain()
    [source_scan] = re.findall(r"LocalTableScan .*", capsys.readouterr().out)
    assert "scd_id" not in source_scan
    expected_df = build_initial_versions(initial_df.union(changes_df), "id", "at")
    assert to_multiset(updated_df.select("id", "at", "scd_id")) == to_multiset(
        expected_df.select("id", "at", "scd_id")
    )


def test_stored_version_ids_are_shuffled_only_if_they_cannot_be_derived(spark):
    source_df = spark.range(0, 10_000, 1, 1).selectExpr(
        "id", f"TIMESTAMP_NTZ '{T1}' AS at"
    )
    scd_id_expr = "IF(id < 2, concat('imported-', id), scd_id) AS scd_id"
    history_df = build_initial_versions(source_df, "id", "at").selectExpr(
        "id", "at", scd_id_expr, "version_no", "valid_from", "valid_to"
    )
    history_df = materialize(history_df)
    changes_df = create_small_dataframe(
        spark, [(1, T2), (2, T2)], "id bigint, at timestamp_ntz"
    )
    with row_traffic(spark) as metrics:
        updated_rows = apply_scd2_changes(history_df, changes_df, "id", "at").collect()
    assert to_multiset(
        (row.id, row.scd_id) for row in updated_rows if row.at == T1
    ) == to_multiset(history_df.select("id", "scd_id"))
    assert metrics["shuffled_bytes"] < 16 * 10_000
