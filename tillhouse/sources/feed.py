"""Change data capture (CDC) feed: Parquet files containing every version of every operational row."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp
from tillhouse.model import REVIEWS, SourceTable
from tillhouse.operators.neighbours import (
    id_range_bucket,
    partition_by_id_range,
    is_integral_column,
)
from tillhouse.operators.versions import get_latest_per_key
from tillhouse.scratch import COMPACT_PARQUET_OPTIONS, materialize
from tillhouse.sources.base import Source, file_stream_reader

VISIBLE_AT = "visible_at"


@dataclass(frozen=True)
class ChangeFeed:
    """The folder with ``src_<table>.parquet`` for each operational table, and ``reviews.parquet``.

    Each version carries ``visible_at``, the time it became readable, so the feed can show the database as it
    was at any time ``as_of``. Rows that agree in id and ``visible_at`` must be copies. Reviews have no versions:
    every delivery is a row. With ``keep_neighbours``, the current rows come in runs of ids, not spread by id.
    """

    spark: SparkSession
    folder: str
    as_of: datetime | None = None
    keep_neighbours: bool = False

    def at(self, as_of: datetime) -> "ChangeFeed":
        """Return a view of the feed that excludes rows that became visible after ``as_of``."""
        return replace(self, as_of=as_of)

    def versions(self, table: SourceTable) -> DataFrame:
        """Return all captured rows, including superseded versions and duplicates."""
        df = self.spark.read.schema(_ddl(table)).parquet(
            f"{self.folder}/{_file_name(table)}"
        )
        arrival_column = REVIEWS.cursor if table is REVIEWS else VISIBLE_AT
        return (
            df.filter(F.col(arrival_column) <= timestamp(self.as_of))
            if self.as_of
            else df
        )

    def rows(self, table: SourceTable, after: datetime | None = None) -> DataFrame:
        df = self.versions(table)
        is_changed = (
            F.lit(True) if after is None else F.col(table.cursor) > timestamp(after)
        )
        if table is not REVIEWS:
            df = df if after is None else _prune_feed_versions(df, is_changed, after)
            df = self._latest(df, table.key)
        return df.filter(is_changed)

    def rows_where(self, table: SourceTable, condition: str) -> DataFrame:
        """Return current rows matching a SQL ``condition``. Columns used only by the condition are not shuffled."""
        df = self.versions(table).withColumn("_wanted", F.expr(condition))
        return (
            (df if table is REVIEWS else self._latest(df, table.key))
            .filter("_wanted")
            .drop("_wanted")
        )

    def stream(
        self, table: SourceTable, max_bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Return all captured rows as a streaming DataFrame that reads files as they arrive."""
        reader = file_stream_reader(self.spark, max_bytes_per_batch).schema(_ddl(table))
        # Use a glob so the path can be either a single file or a folder.
        return reader.parquet(f"{self.folder}/{{{_file_name(table)}}}")

    def _latest(self, versions: DataFrame, key: str) -> DataFrame:
        keys = [key]
        if self.keep_neighbours and is_integral_column(versions, key):
            versions = partition_by_id_range(versions, key)
            keys = [key, id_range_bucket(key)]
        return get_latest_per_key(versions, keys, VISIBLE_AT).drop(VISIBLE_AT)


def without_id_repartitioning(source: Source) -> Source:
    """Configure ``source`` for a step that does not need hash partitioning by id. Only affects change feeds."""
    return (
        replace(source, keep_neighbours=True)
        if isinstance(source, ChangeFeed)
        else source
    )


def _prune_feed_versions(
    versions: DataFrame, is_changed: Column, after: datetime
) -> DataFrame:
    """Return changed versions and any that could supersede them, to avoid shuffling older history.

    A single scan materializes versions that changed or became visible after the cursor. The feed is rescanned only
    if that finds a future-dated version, to add the versions that became visible between it and the cursor.
    """
    observation = Observation()
    is_new = is_changed | (F.col(VISIBLE_AT) > timestamp(after))
    recent_versions = materialize(
        versions.filter(is_new).observe(observation, F.min(VISIBLE_AT).alias("first")),
        COMPACT_PARQUET_OPTIONS,
    )
    min_visible_at = observation.get["first"]
    if min_visible_at is None or min_visible_at >= after:
        return recent_versions
    return recent_versions.union(
        versions.filter(~is_new & (F.col(VISIBLE_AT) > timestamp(min_visible_at)))
    )


def _file_name(table: SourceTable) -> str:
    return "reviews.parquet" if table is REVIEWS else f"src_{table.name}.parquet"


def _ddl(table: SourceTable) -> str:
    return table.ddl if table is REVIEWS else f"{table.ddl}, {VISIBLE_AT} timestamp_ntz"
