"""Test helpers for comparing results and inspecting Spark execution."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillhouse.definitions import get_sql_definition

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as an unordered multiset, rounding floats to 10 significant digits to ignore numerical noise."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def assert_matches_sql_definition(
    result_df: DataFrame, job: Callable, data_dir: str | Path, allow_empty: bool = False
) -> None:
    expected = connect_duckdb(data_dir).sql(get_sql_definition(job))
    duckdb_types = [str(dtype).lower().replace(" ", "") for dtype in expected.types]
    assert result_df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, duckdb_types)
    ]
    expected_rows = expected.fetchall()
    assert (
        expected_rows or allow_empty
    ), f"{job.__name__} has no rows on {data_dir}, so the comparison would prove nothing"
    assert to_multiset(result_df) == to_multiset(expected_rows)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def row_traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the rows ``read``, ``shuffled`` and ``written`` by the block's tasks, populated on exit.

    ``shuffled_bytes`` is the compressed size of the shuffled rows.
    """
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    # Spark evicts skipped stages from the status store early, so ignore stages that are no longer tracked.
    get_stage_info = spark.sparkContext.statusTracker().getStageInfo
    for stage_id in filter(
        get_stage_info, range(first_stage_id, sc.dagScheduler().nextStageId())
    ):
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )
        metrics.update(shuffled_bytes=stage.shuffleWriteBytes())


def collect_tables(warehouse) -> dict:
    """Collect each warehouse table as a multiset of rows, keyed by table address."""
    return {
        address: to_multiset(table.read())
        for address, table in warehouse.tables().items()
    }
