"""Staging layer: the valid rows of each table, upserted incrementally. Whitespace and case are preserved."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame

from tillhouse.functions.money import line_amount
from tillhouse.functions.times import timestamp
from tillhouse.model import (
    CUSTOMERS,
    EMPLOYEES,
    ORDER_ITEMS,
    ORDERS,
    PARENT_TABLES,
    PRODUCTS,
    STORES,
    SourceTable,
)
from tillhouse.operators.joins import enable_skew_split
from tillhouse.plans.ingest import NO_LOOKBACK
from tillhouse.session import map_concurrently
from tillhouse.sources import ChangeFeed, Source, StoredSource
from tillhouse.warehouse import Layer, Table, Warehouse

# Fallback cursor for a table that exists but has no timestamped rows.
CURSOR_FLOOR = datetime(1900, 1, 1)


@dataclass(frozen=True)
class StagingModel:
    """Cleaning rules for ``table``: a SQL predicate for ``valid`` rows, and the ``derived`` columns.

    ``columns`` lists the output columns. It defaults to all declared and derived columns, with the cursor last.
    """

    table: SourceTable
    valid: str = "true"
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    columns: Sequence[str] | None = None

    def clean(self, df: DataFrame) -> DataFrame:
        return self._shaped(df.filter(self._kept))

    def valid_rows(self, source: Source) -> DataFrame:
        """Return the cleaned current rows of ``source``. A change feed evaluates the predicate before shuffling."""
        if isinstance(source, ChangeFeed):
            return self._shaped(source.rows_where(self.table, self._kept))
        return self.clean(source.rows(self.table))

    def ready_to_join(self, source: Source) -> DataFrame:
        """Return the valid rows of ``source``. As with a stored table, joins can split skewed foreign keys."""
        df = self.clean(source.rows(self.table))
        return (
            enable_skew_split(df, self.table.key) if self.table in PARENT_TABLES else df
        )

    @property
    def _kept(self) -> str:
        return f"{self.table.key} IS NOT NULL AND ({self.valid})"

    def _shaped(self, valid_df: DataFrame) -> DataFrame:
        data_columns = [
            name for name in self.table.columns if name != self.table.cursor
        ]
        columns = self.columns or [*data_columns, *self.derived, self.table.cursor]
        return valid_df.select(
            [
                self.derived[name]().alias(name) if name in self.derived else name
                for name in columns
            ]
        )


STAGING_MODELS = {
    model.table.name: model
    for model in (
        StagingModel(CUSTOMERS),
        StagingModel(STORES),
        StagingModel(PRODUCTS, valid="unit_price > 0"),
        StagingModel(EMPLOYEES),
        StagingModel(ORDERS),
        StagingModel(
            ORDER_ITEMS,
            valid="quantity > 0 AND unit_price > 0",
            derived={"line_amount": line_amount},
        ),
    )
}


@dataclass(frozen=True)
class StagingResult:
    """The number of rows ``merged`` by a run, and the resulting ``table``."""

    table_name: str
    merged: int
    table: Table


def stage(
    source: Source,
    warehouse: Warehouse,
    run_at: datetime,
    models: Iterable[StagingModel] = STAGING_MODELS.values(),
    lookback: timedelta = NO_LOOKBACK,
    full_refresh: bool = False,
) -> list[StagingResult]:
    """Upsert valid rows newer than each table's cursor into staging, setting ``processed_at`` to ``run_at``.

    Rows are never deleted, so a row that becomes invalid keeps its last valid values until a ``full_refresh``.
    A column added to a model is null in existing rows; a removed column is null in new rows.
    """
    # Bronze is already upserted by key, so its keys are unique.
    from_bronze = isinstance(source, StoredSource) and source.layer == Layer.BRONZE

    def stage_table(model: StagingModel) -> StagingResult:
        table = warehouse.copy_of(Layer.STAGING, model.table)
        rebuild = full_refresh or not table.exists
        since = None if rebuild else (table.newest or CURSOR_FLOOR) - lookback
        df = model.clean(source.rows(model.table, since)).withColumn(
            "processed_at", timestamp(run_at)
        )
        merged_count = (
            table.overwrite(df)
            if rebuild
            else table.merge(df, [model.table.key], unique=from_bronze).written
        )
        return StagingResult(model.table.name, merged_count, table)

    return map_concurrently(warehouse.spark, stage_table, models)


def build_cleaned_tables(
    source: Source, table_names: Iterable[str] = STAGING_MODELS
) -> dict[str, DataFrame]:
    """Return the rows that a full refresh from ``source`` would stage, without writing them."""
    return {name: STAGING_MODELS[name].ready_to_join(source) for name in table_names}


def read_staged_tables(
    warehouse: Warehouse, table_names: Iterable[str] = STAGING_MODELS
) -> dict[str, DataFrame]:
    """Read the staging tables, keyed by table name."""
    return {name: warehouse.table(Layer.STAGING, name).read() for name in table_names}
