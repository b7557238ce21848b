from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from tests.support import to_multiset, row_traffic, settings
from tillhouse.session import create_small_dataframe
from tillhouse.warehouse import Layout, Table

DDL = "id bigint, value string, at timestamp_ntz"
JAN, FEB, MAR = (datetime(2026, month, 15) for month in (1, 2, 3))
MONTHLY_LAYOUT = Layout("at", monthly=True)
ONE_ROW_PER_FILE_CONF = {"spark.sql.files.maxRecordsPerFile": "1"}


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), MONTHLY_LAYOUT)


@pytest.fixture
def frame(spark):
    return lambda *rows, ddl=DDL: create_small_dataframe(spark, rows, ddl)


def reopen_table(table: Table) -> Table:
    return Table(table.spark, table.location)


@pytest.mark.parametrize(
    "layout", [MONTHLY_LAYOUT, Layout("at")], ids=["monthly", "flat"]
)
@pytest.mark.parametrize(
    "broadcast_limit", [-1, 1 << 20], ids=["shuffled", "broadcast"]
)
def test_merge_upserts_and_deletes_by_key(
    spark, tmp_path, frame, layout, broadcast_limit
):
    rng, expected = Random(broadcast_limit), {}
    for step in range(6):
        ids = rng.sample([None, -(2**63), 2**63 - 1, *range(8)], rng.randrange(1, 7))
        changes = [
            (id_, f"v{step}", rng.choice([None, JAN, FEB, MAR]), rng.random() < 0.3)
            for id_ in ids
        ]
        table = Table(spark, str(tmp_path), layout)
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_limit)}
        ):
            counts = table.merge(
                frame(*changes, ddl=f"{DDL}, gone boolean"), ["id"], delete="gone"
            )

        assert counts.dropped == sum(expected.pop(id_, None) is not None for id_ in ids)
        expected |= {row[0]: row[:3] for row in changes if not row[3]}
        table = reopen_table(table)
        assert to_multiset(table.read()) == to_multiset(expected.values())
        assert table.row_count == len(expected)
        assert table.newest == max(
            (row[2] for row in expected.values() if row[2]), default=None
        )


@pytest.mark.parametrize(
    "layout", [MONTHLY_LAYOUT, Layout("at")], ids=["monthly", "flat"]
)
@pytest.mark.parametrize("key", ["id", "value"])
def test_large_merge_across_all_months_does_not_rewrite_existing_files(
    spark, tmp_path, layout, key
):
    def create_df(*range_args: int):
        timestamp_expr = "make_timestamp_ntz(2025, id % 12 + 1, 1, 0, 0, 0) AS at"
        return spark.range(*range_args).selectExpr(
            "id", "string(id) AS value", timestamp_expr
        )

    table = Table(spark, str(tmp_path), layout)
    table.overwrite(create_df(60_000))
    files_before = set(table.read().inputFiles())
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), row_traffic(
        spark
    ) as metrics:
        counts = table.merge(
            create_df(60_000, 70_000).union(create_df(0, 60_000, 1001)), [key]
        )
    assert (counts.written, counts.dropped, metrics["written"]) == (
        10_060,
        60,
        10_060 + 60,
    )
    assert files_before < set(table.read().inputFiles())
    assert (
        table.read().exceptAll(create_df(70_000)).isEmpty()
        and table.read().count() == 70_000
    )


def test_merge_keeps_latest_row_per_key_regardless_of_input_order(table, frame):
    batch = [
        (1, "old", JAN),
        (1, "new", FEB),
        (1, "undated", None),
        (2, "b", JAN),
        (2, "c", JAN),
        (None, "n", JAN),
    ] * 2
    table.merge(frame(*batch), ["id"])
    first_result = to_multiset(table.read())
    assert table.merge(frame(*reversed(batch)), ["id"]).written == table.row_count == 3
    assert to_multiset(table.read()) == first_result and (1, "new", FEB) in first_result


def test_compaction_purges_deleted_rows(table, frame):
    table.overwrite(frame((1, "a", JAN), (2, "b", JAN)))
    table.merge(frame((2, "c", JAN)), ["id"])
    table.compact()
    [file] = table.read().inputFiles()
    assert to_multiset(table.spark.read.schema(DDL).parquet(file)) == to_multiset(
        [(1, "a", JAN), (2, "c", JAN)]
    )


def test_merging_empty_batch_writes_no_files(table, frame):
    table.overwrite(frame((1, "a", JAN)))
    paths_before = sorted(Path(table.location).rglob("*"))
    assert table.merge(frame(), ["id"]).written == 0
    assert sorted(Path(table.location).rglob("*")) == paths_before


def test_empty_first_batch_creates_empty_table(table, frame):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.merge(frame(), ["id"])
    assert reopen_table(table).read().dtypes == frame().dtypes
    assert reopen_table(table).read().collect() == []


def test_schema_evolution_handles_new_and_missing_columns(table, frame):
    table.overwrite(frame((1, "a", JAN), (2, "b", JAN)))
    table.merge(
        frame((2, FEB, 7), ddl="id bigint, at timestamp_ntz, extra int"), ["id"]
    )
    table.merge(frame(ddl="id bigint, at timestamp_ntz, unused date"), ["id"])
    assert to_multiset(reopen_table(table).read()) == to_multiset(
        [(1, "a", JAN, None, None), (2, None, FEB, 7, None)]
    )


def test_merge_rejects_column_type_change(table, frame):
    table.overwrite(frame((1, "a", JAN)))
    with pytest.raises(ValueError, match="stored as string"):
        table.merge(
            frame((1, 5, JAN), ddl="id bigint, value int, at timestamp_ntz"), ["id"]
        )
    assert to_multiset(reopen_table(table).read()) == to_multiset([(1, "a", JAN)])


def test_failed_write_leaves_table_unchanged(spark, table, frame):
    table.overwrite(frame((1, "a", JAN)))
    failing_df = spark.range(8).selectExpr(
        "id", "IF(id = 5, raise_error('lost'), 'x') AS value", "localtimestamp() AS at"
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert to_multiset(reopen_table(table).read()) == to_multiset([(1, "a", JAN)])


def test_self_overwrite_preserves_reader_snapshot(table, frame):
    table.overwrite(frame((1, "a", JAN)))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.selectExpr("id + 1 AS id", "value", "at"))
    assert to_multiset(snapshot_df) == to_multiset([(1, "a", JAN)])
    assert to_multiset(table.read()) == to_multiset([(2, "a", JAN)])


def test_stale_writer_fails_on_commit_conflict(table, frame):
    table.overwrite(frame((1, "a", JAN)))
    stale_writer = reopen_table(table)
    table.append(frame((2, "b", JAN)))
    with pytest.raises(FileExistsError):
        stale_writer.append(frame((3, "c", JAN)))
    assert reopen_table(table).row_count == 2


def test_replayed_batch_is_skipped_after_compaction(table, frame):
    for batch_id in range(3):
        table.append(frame((batch_id, "a", JAN)), batch_id)
    table.compact()
    assert reopen_table(table).append(frame((2, "a", JAN)), batch=2) == 0
    assert to_multiset(reopen_table(table).read()) == to_multiset(
        (id_, "a", JAN) for id_ in range(3)
    )
    assert len(table.read().inputFiles()) == 1


def test_date_range_read_prunes_monthly_partitions(table, frame):
    table.overwrite(frame((1, "a", JAN), (2, "b", FEB), (3, "c", MAR), (4, "d", None)))
    assert to_multiset(table.read_between(FEB, MAR).select("id")) == to_multiset([(2,)])
    assert len(table.read_between(MAR).inputFiles()) == 1
    assert to_multiset(table.read_undated().select("id")) == to_multiset([(4,)])


def test_date_range_read_skips_older_files_within_partition(table, frame):
    for day in (1, 2, 3):
        table.append(frame((day, "a", JAN.replace(day=day))))
    assert len(table.read_between(JAN.replace(day=3)).inputFiles()) == 1


def test_delete_by_any_column(table, frame):
    table.overwrite(frame((1, "a", JAN), (2, "b", MAR), (3, "b", FEB), (4, None, JAN)))
    assert table.delete(frame(("b",), ("b",), (None,), ddl="value string")) == 3
    assert (to_multiset(table.read()), table.newest) == (
        to_multiset([(1, "a", JAN)]),
        JAN,
    )


def test_obsolete_paths_cover_exactly_the_unused_files(spark, table, frame):
    table.overwrite(frame((1, "a", JAN)))
    with settings(spark, ONE_ROW_PER_FILE_CONF):
        table.overwrite(
            frame((1, "a", JAN), (2, "b", FEB), (3, "c", FEB), (4, "d", MAR))
        )
    table.merge(frame((2, "e", MAR), (4, "f", MAR)), ["id"])
    files = Path(table.location).rglob("*.parquet")
    obsolete_paths = table.obsolete_paths()
    active_files = [
        file
        for file in files
        if not any(file.is_relative_to(path) for path in obsolete_paths)
    ]
    assert {f"file://{file}" for file in active_files} == set(table.read().inputFiles())


def test_partitioned_writes_do_not_shuffle_until_compaction(spark, table):
    df = spark.range(0, 900, 1, 4).selectExpr(
        "id", "make_timestamp_ntz(2026, id % 3 + 1, 15, 0, 0, 0) AS at"
    )
    with row_traffic(spark) as metrics:
        table.overwrite(df)
        table.append(df)
    assert (metrics["shuffled"], metrics["written"]) == (0, 1800)
    assert table.read_between(FEB, MAR).count() == 600
    table.compact()
    assert len(table.read().inputFiles()) == 3


def test_consecutive_ids_compress_well(spark, tmp_path):
    Table(spark, str(tmp_path)).overwrite(spark.range(0, 100_000, 1, 1))
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 400_000


def test_large_merge_shuffles_only_matching_id_ranges(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.overwrite(spark.range(200_000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), row_traffic(
        spark
    ) as metrics:
        counts = table.merge(
            spark.range(200_000, 201_000).union(spark.range(0, 200_000, 1000)), ["id"]
        )
    assert (counts.written, counts.dropped, table.read().count()) == (
        1200,
        200,
        201_000,
    )
    assert metrics["shuffled"] < 20_000


def test_read_broadcasts_small_delete_set_to_avoid_shuffle(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path))
    table.overwrite(spark.range(1000))
    table.delete(spark.range(10))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}), row_traffic(
        spark
    ) as metrics:
        assert to_multiset(table.read()) == to_multiset(zip(range(10, 1000)))
    assert metrics["shuffled"] == 0
    monkeypatch.setattr("tillhouse.warehouse.table._MAX_BROADCAST_DROPS", 9)
    with row_traffic(spark) as metrics:
        assert to_multiset(table.read()) == to_multiset(zip(range(10, 1000)))
    assert metrics["shuffled"] == 1010


def test_ascending_ids_are_delta_encoded(spark, tmp_path):
    Table(spark, str(tmp_path)).overwrite(spark.range(0, 700_000, 7, 1))
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 20_000
