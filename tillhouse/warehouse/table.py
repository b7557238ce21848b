"""Atomic overwrite, append and merge operations on Parquet tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.files import HadoopFileSystem, OwnFolder
from tillhouse.functions.times import timestamp
from tillhouse.operators.joins import enable_skew_split
from tillhouse.operators.neighbours import id_range_bucket, is_integral_column
from tillhouse.operators.versions import get_first_per_key
from tillhouse.scratch import COMPACT_PARQUET_OPTIONS
from tillhouse.warehouse.contents import (
    DELETED_PARTITION,
    MONTH_COLUMN,
    UNDATED_PARTITION,
    Contents,
    Layout,
    WriteEntry,
    to_month_key,
)
from tillhouse.warehouse.keys import filter_by_keys, median_id_sql
from tillhouse.warehouse.pointer import VersionPointer

# Each row is stored with an id and a date, since Parquet predicate pushdown works on dates but not on timestamp_ntz.
_ROW, _DAY = "_row", "_day"
_DROPPED = "dropped"
# Broadcast dropped row ids up to this limit to avoid shuffling the whole table on every read.
_MAX_BROADCAST_DROPS = 2_000_000


@dataclass(frozen=True)
class MergeCounts:
    """Counts of the rows a merge wrote and of the existing rows it replaced or deleted."""

    written: int
    dropped: int


@dataclass(frozen=True)
class _WriteMetrics:
    """Metrics collected while writing a DataFrame."""

    rows: int = 0
    undated: int = 0
    months: Sequence[int] = ()
    last_row: int | None = None
    newest: datetime | None = None
    median: int | None = None


class Table:
    """A table of immutable Parquet folders, tracked by a version pointer along with their schema and row count.

    Merges use merge-on-read: each adds a folder with the new rows and the ids of the rows they replace. Readers
    exclude the replaced rows with an anti join until :meth:`compact` rewrites all folders into one.

    :meth:`read` returns a snapshot that later writes do not affect. Columns missing from a folder are read as null.
    ``layout`` defaults to the stored layout, and a different one takes effect on the next :meth:`overwrite`. A write
    is skipped if its ``batch`` number matches the last committed batch, so micro-batch retries are idempotent.
    """

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout | None = None
    ):
        self.spark = spark
        self.location = location
        self._data = f"{location}/data"
        self._files = HadoopFileSystem(spark, location)
        self._pointer = VersionPointer(self._files, f"{location}/versions")
        metadata = self._pointer.value
        self._stored = (
            Contents.from_json(metadata) if metadata else Contents(layout or Layout())
        )
        self._next_layout = layout or self._stored.layout

    @property
    def exists(self) -> bool:
        return self._pointer.value is not None

    @property
    def layout(self) -> Layout:
        return self._stored.layout

    @property
    def row_count(self) -> int:
        return self._stored.rows

    @property
    def undated_count(self) -> int:
        """The number of rows returned by :meth:`read_undated`."""
        return self._stored.undated

    @property
    def newest(self) -> datetime | None:
        """The maximum value of the time column. It is committed with the rows, so it is never ahead of the data."""
        return self._stored.newest

    def read(self) -> DataFrame:
        return self._scan(self._stored).drop(_ROW, _DAY)

    def read_between(self, start: datetime, end: datetime = datetime.max) -> DataFrame:
        """Return the rows in the time range ``[start, end)``, pruning older writes, months and days."""

        def may_overlap_range(write: WriteEntry, month: int) -> bool:
            in_range = (
                to_month_key(start) <= month <= to_month_key(end)
                or not self.layout.monthly
            )
            return in_range and write.newest is not None and write.newest >= start

        time_col = F.col(self.layout.time_column)
        pruned_df = self._scan(self._stored, may_overlap_range).filter(
            f"{_DAY} >= DATE '{start.date()}'"
        )
        df = pruned_df.drop(_ROW, _DAY).filter(time_col >= timestamp(start))
        return df if end == datetime.max else df.filter(time_col < timestamp(end))

    def read_undated(self) -> DataFrame:
        """Return the rows of a month-partitioned table whose time column is null."""
        return self._scan(
            self._stored, lambda _, month: month == UNDATED_PARTITION
        ).drop(_ROW, _DAY)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df``, using all of its columns as the join key."""
        median_id = keys_df.selectExpr(median_id_sql(keys_df, keys_df.columns)).first()[
            0
        ]
        return filter_by_keys(
            self.read(),
            enable_skew_split(keys_df.distinct(), keys_df.columns[0]),
            median_id,
        )

    def overwrite(self, df: DataFrame, order: Sequence[str] = ()) -> int:
        """Replace the table's data and schema, sorting each file by ``order``. Return the new row count."""
        return self._add(Contents(self._next_layout), df, order).written

    def copy_from(self, source: "Table") -> None:
        """Replace the table with the rows, schema and layout of ``source``."""
        self._add(Contents(source.layout), source.read())

    def append(
        self, df: DataFrame, batch: int | None = None, order: Sequence[str] = ()
    ) -> int:
        """Append ``df`` and return the number of rows written. Sorting by ``order`` speeds up lookups on those columns."""
        return (
            0 if self._holds(batch) else self._add(self._with(batch), df, order).written
        )

    def merge(
        self,
        changes_df: DataFrame,
        key_columns: Sequence[str],
        *,
        delete: str | None = None,
        batch: int | None = None,
        unique: bool = False,
    ) -> MergeCounts:
        """Upsert ``changes_df``, matching existing rows on ``key_columns`` with null-safe equality.

        ``delete`` names a boolean column that flags deletes. The other changes are deduplicated to the latest row per
        key by the table's time column, with a row hash as the tiebreaker. ``changes_df`` is evaluated once.
        Set ``unique`` if the keys are known to be unique, to skip deduplication and its shuffle.
        """
        if self._holds(batch):
            return MergeCounts(0, 0)
        time_col = (
            F.col(self.layout.time_column) if self.layout.time_column else F.lit(0)
        )
        # Adding the id range bucket leaves the groups unchanged, but avoids reshuffling input already partitioned by it.
        group_columns = (
            [*key_columns, id_range_bucket(key_columns[0])]
            if is_integral_column(changes_df, key_columns[0])
            else key_columns
        )
        order_by = (F.expr(_is_true_sql(delete)), time_col.desc(), F.xxhash64("*"))
        deduplicated_df = (
            changes_df
            if unique
            else get_first_per_key(changes_df, group_columns, *order_by)
        )
        return self._add(
            self._with(batch),
            deduplicated_df,
            key_columns,
            replacing=True,
            delete=delete,
        )

    def delete(self, keys_df: DataFrame) -> int:
        """Delete the rows that match ``keys_df`` on all of its columns, and return the number deleted."""
        tombstones_df = (
            self.read().limit(0).unionByName(keys_df, allowMissingColumns=True)
        )
        return self.merge(
            tombstones_df.withColumn("_gone", F.lit(True)),
            keys_df.columns,
            delete="_gone",
        ).dropped

    def extend_undated(self, df: DataFrame) -> None:
        """Replace a monthly table's undated rows with ``df`` if it has more rows. No other partitions are read.

        Used to update history tables: each change adds a row and sets the end time of the version it supersedes.
        """
        writes = [
            replace(write, months=sorted({*write.months} - {UNDATED_PARTITION}))
            for write in self._stored.writes
        ]
        dated_contents = replace(
            self._stored,
            writes=writes,
            rows=self.row_count - self.undated_count,
            undated=0,
        )
        folder, added = self._write(dated_contents, df)
        if added.rows > self.undated_count:
            self._publish(
                replace(dated_contents, schema=dated_contents.schema_with(df.schema)),
                folder,
                added,
                _WriteMetrics(),
            )
        else:
            folder.remove()

    def compact(self) -> None:
        """Rewrite the table into one folder, sorting each file by the first column and purging dropped rows."""
        if len(self._stored.writes) > 1:
            df = self.read() if self.layout.monthly else self.read().hint("rebalance")
            self._add(
                Contents(self.layout, batch=self._stored.batch),
                df,
                df.columns[:1],
                gather_months=True,
            )

    def obsolete_paths(self) -> list[str]:
        """Return the paths left by old versions and aborted writes. They are safe to delete once no job is using the table."""
        writes = {write.folder: write for write in self._stored.writes}
        unused = [name for name in self._files.names(self._data) if name not in writes]
        for folder, write in writes.items():
            used = {
                "_SUCCESS",
                write.drops and _DROPPED,
                *(f"{MONTH_COLUMN}={month}" for month in write.months),
            }
            unused += [
                f"{folder}/{name}"
                for name in self._files.names(f"{self._data}/{folder}")
                if name not in used
            ]
        return [
            f"{self._data}/{name}" for name in sorted(unused)
        ] + self._pointer.obsolete_files()

    def _holds(self, batch: int | None) -> bool:
        return batch is not None and self._stored.batch == batch

    def _with(self, batch: int | None) -> Contents:
        return self._stored if batch is None else replace(self._stored, batch=batch)

    def _scan(
        self,
        contents: Contents,
        partition_filter: Callable[[WriteEntry, int], bool] = lambda *_: True,
    ) -> DataFrame:
        """Read the partitions matching ``partition_filter``, with row ids, excluding rows dropped by later writes."""
        if not contents.writes:
            raise FileNotFoundError(f"no table at {self.location}")
        partition_paths, drop_counts_by_path = [], {}
        for write in contents.writes:
            if partition_paths and write.drops:
                drop_counts_by_path[f"{self._data}/{write.folder}/{_DROPPED}"] = (
                    write.drops
                )
            partition_paths += [
                f"{self._data}/{write.folder}/{MONTH_COLUMN}={m}"
                for m in write.months
                if partition_filter(write, m)
            ]
        df = self.spark.read.schema(
            f"{contents.schema.toDDL()}, {_ROW} bigint, {_DAY} date"
        ).parquet(*partition_paths)
        if not drop_counts_by_path:
            return df
        dropped_ids_df = self.spark.read.schema(f"{_ROW} bigint").parquet(
            *drop_counts_by_path
        )
        join_hint = (
            "broadcast"
            if sum(drop_counts_by_path.values()) <= _MAX_BROADCAST_DROPS
            else "merge"
        )
        return df.join(dropped_ids_df.hint(join_hint), _ROW, "left_anti")

    def _add(
        self,
        base: Contents,
        df: DataFrame,
        key_columns: Sequence[str] = (),
        replacing: bool = False,
        delete: str | None = None,
        gather_months: bool = False,
    ) -> MergeCounts:
        """Commit ``df`` on top of ``base``. If ``replacing`` is set, drop existing rows that match on ``key_columns``."""
        base = replace(
            base, schema=base.schema_with((df.drop(delete) if delete else df).schema)
        )
        (folder, added), dropped = (
            self._write(base, df, key_columns, delete, gather_months),
            _WriteMetrics(),
        )
        if replacing and base.rows and added.months:
            written_paths = (
                f"{folder.location}/{MONTH_COLUMN}={month}" for month in added.months
            )
            keys_df = (
                self.spark.read.schema(base.schema)
                .parquet(*written_paths)
                .select(*key_columns)
            )
            replaced_df = filter_by_keys(self._scan(base), keys_df, added.median)
            replaced_df, get_metrics = _observe_write_metrics(
                replaced_df.selectExpr("*", f"{base.layout.month} AS {MONTH_COLUMN}"),
                base.layout,
            )
            _parquet_writer(replaced_df.select(_ROW)).parquet(
                f"{folder.location}/{_DROPPED}"
            )
            dropped = get_metrics()
        if added.rows or dropped.rows or base != self._stored:
            self._publish(base, folder, added, dropped)
        else:
            folder.remove()
        return MergeCounts(added.rows, dropped.rows)

    def _write(
        self,
        base: Contents,
        df: DataFrame,
        order: Sequence[str] = (),
        delete: str | None = None,
        rebalance: bool = False,
    ) -> tuple[OwnFolder, _WriteMetrics]:
        """Write ``df`` as one file per task and month. ``rebalance`` produces fewer files at the cost of a shuffle."""
        df = df.selectExpr(
            "*",
            f"IF({_is_true_sql(delete)}, {DELETED_PARTITION}, {base.layout.month}) AS {MONTH_COLUMN}",
        )
        if base.layout.monthly and rebalance:
            # A rebalance still splits a large month partition across multiple tasks.
            df = df.hint("rebalance", MONTH_COLUMN)
        metadata_exprs = (
            f"{base.next_row} + monotonically_increasing_id() AS {_ROW}",
            f"{base.layout.day} AS {_DAY}",
        )
        df, get_metrics = _observe_write_metrics(
            (df.drop(delete) if delete else df).selectExpr("*", *metadata_exprs),
            base.layout,
            order,
        )
        folder = self._files.new_folder(self._data, "write")
        if base.layout.monthly or delete:
            _parquet_writer(df.sortWithinPartitions(MONTH_COLUMN, *order)).partitionBy(
                MONTH_COLUMN
            ).parquet(folder.location)
        else:
            df = df.sortWithinPartitions(*order) if order else df
            _parquet_writer(df.drop(MONTH_COLUMN)).parquet(
                f"{folder.location}/{MONTH_COLUMN}={UNDATED_PARTITION}"
            )
        return folder, get_metrics()

    def _publish(
        self,
        base: Contents,
        folder: OwnFolder,
        added: _WriteMetrics,
        dropped: _WriteMetrics,
    ) -> None:
        contents = replace(
            base,
            writes=[
                *base.writes,
                WriteEntry(
                    folder.name,
                    sorted({*added.months} - {DELETED_PARTITION}),
                    added.newest,
                    dropped.rows,
                ),
            ],
            rows=base.rows + added.rows - dropped.rows,
            undated=base.undated + added.undated - dropped.undated,
            newest=max(filter(None, (base.newest, added.newest)), default=None),
            next_row=base.next_row if added.last_row is None else added.last_row + 1,
        )
        if contents.newest == dropped.newest != added.newest:
            max_timestamp = F.max(base.layout.time_column).cast("timestamp_ntz")
            contents = replace(
                contents, newest=self._scan(contents).agg(max_timestamp).first()[0]
            )
        self._pointer.move(contents.to_json())
        self._stored = contents


def _parquet_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.options(**COMPACT_PARQUET_OPTIONS)


def _is_true_sql(flag_column: str | None) -> str:
    return f"`{flag_column}` IS TRUE" if flag_column else "false"


def _observe_write_metrics(
    df: DataFrame, layout: Layout, key_columns: Sequence[str] = ()
) -> tuple[DataFrame, Callable[[], _WriteMetrics]]:
    """Return ``df`` with an observation attached, and a function that returns the metrics once it has been written."""
    observation = Observation()
    not_deleted_sql = f"{MONTH_COLUMN} != {DELETED_PARTITION}"
    metric_exprs = {
        "rows": f"count_if({not_deleted_sql})",
        "undated": f"count_if({MONTH_COLUMN} = {UNDATED_PARTITION})",
    }
    metric_exprs |= {
        "months": f"collect_set({MONTH_COLUMN})",
        "last_row": f"max({_ROW})",
    }
    if key_columns:
        metric_exprs["median"] = median_id_sql(df, key_columns)
    if layout.time_column:
        metric_exprs["newest"] = (
            f"CAST(max(IF({not_deleted_sql}, `{layout.time_column}`, NULL)) AS timestamp_ntz)"
        )
    observed_df = df.observe(
        observation,
        *(F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()),
    )
    return observed_df, lambda: _WriteMetrics(**observation.get)
