"""Bronze layer: raw copies of the operational tables, loaded incrementally using a cursor."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import null_safe_equal
from tillhouse.functions.times import timestamp
from tillhouse.model import OPERATIONAL_TABLES, SourceTable
from tillhouse.operators.ordering import with_global_row_number
from tillhouse.scratch import temporary
from tillhouse.session import map_concurrently
from tillhouse.sources import Source
from tillhouse.sources.feed import without_id_repartitioning
from tillhouse.warehouse import Layer, Table, Warehouse

log = logging.getLogger(__name__)

NO_LOOKBACK = timedelta(0)


@dataclass(frozen=True)
class TableIngestResult:
    """Ingestion metrics for one bronze table in one run.

    ``unchanged`` counts rows that were reread but not rewritten. ``recovered`` counts late-arriving rows that were
    upserted with a timestamp at or before the cursor. Both are zero without a lookback.
    """

    table_name: str
    cursor_before: datetime | None
    cursor_after: datetime | None
    bronze_rows: int
    inserted: int
    updated: int
    unchanged: int = 0
    recovered: int = 0


@dataclass(frozen=True)
class IngestReport:
    tables: Sequence[TableIngestResult]

    @property
    def upserted(self) -> int:
        """Total number of rows inserted or updated by the run."""
        return sum(result.inserted + result.updated for result in self.tables)


def ingest(
    source: Source,
    warehouse: Warehouse,
    tables: Sequence[SourceTable] = OPERATIONAL_TABLES,
    lookback: timedelta = NO_LOOKBACK,
) -> IngestReport:
    """Upsert rows newer than each table's cursor into bronze, or load all rows on the first run.

    The cursor is the latest timestamp in bronze, so an interrupted run is safe to retry. Late-arriving rows are
    missed unless their timestamp is within ``lookback`` of the cursor. Rows are never deleted.
    """
    source = without_id_repartitioning(source)

    def ingest_table(table: SourceTable) -> TableIngestResult:
        bronze = warehouse.copy_of(Layer.BRONZE, table)
        cursor = bronze.newest
        if cursor and lookback:
            since = cursor - lookback
            counts = _merge_overlap(
                bronze, source.rows(table, since), bronze.read_between(since), table
            )
        else:
            counts = _merge(bronze, source.rows(table, cursor), table)
        return TableIngestResult(
            table.name, cursor, bronze.newest, bronze.row_count, **counts
        )

    report = IngestReport(map_concurrently(warehouse.spark, ingest_table, tables))
    for result in report.tables:
        log.info(
            "%s: %d rows inserted, %d updated",
            result.table_name,
            result.inserted,
            result.updated,
        )
    log.info(
        "upserted %d rows into %d bronze tables", report.upserted, len(report.tables)
    )
    return report


def extract_in_order(
    source: Source, table: SourceTable, cursor: datetime | None
) -> DataFrame:
    """Return rows newer than ``cursor``, numbered in timestamp order as ``batch_position``.

    Ingestion does not need ordering. This is for consumers that apply changes sequentially.
    """
    return with_global_row_number(
        source.rows(table, cursor), [table.cursor, table.key], "batch_position"
    )


def _merge(bronze: Table, batch_df: DataFrame, table: SourceTable) -> dict[str, int]:
    result = bronze.merge(batch_df, [table.key])
    return {"inserted": result.written - result.dropped, "updated": result.dropped}


def _merge_overlap(
    bronze: Table, batch_df: DataFrame, overlap_df: DataFrame, table: SourceTable
) -> dict[str, int]:
    """Upsert a batch that overlaps the existing rows in ``overlap_df``. Unchanged rows are counted but not written."""
    existing_df = overlap_df.unionByName(batch_df.limit(0), allowMissingColumns=True)
    joined_df = batch_df.alias("new").join(
        existing_df.alias("old"), F.expr(f"new.{table.key} = old.{table.key}"), "left"
    )
    is_unchanged = null_safe_equal("new", "old", batch_df.columns).alias("_unchanged")
    is_changed = ~F.col("_unchanged")
    is_late = F.col(table.cursor) <= timestamp(bronze.newest)
    # A live source must be read only once, or the counts and the stored rows could disagree.
    with temporary(joined_df.select("new.*", is_unchanged)) as df:
        counts_df = df.agg(
            F.count_if(~is_changed).alias("unchanged"),
            F.count_if(is_changed & is_late).alias("recovered"),
        )
        return counts_df.first().asDict() | _merge(
            bronze, df.filter(is_changed).drop("_unchanged"), table
        )
