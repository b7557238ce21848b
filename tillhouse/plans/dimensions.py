"""SCD Type 2 dimensions that snapshot the source state on each run."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.times import timestamp
from tillhouse.model import ORDERS
from tillhouse.operators.history import apply_scd2_changes, build_initial_versions
from tillhouse.operators.joins import as_of_join, enable_skew_split
from tillhouse.plans.staging import build_cleaned_tables
from tillhouse.plans.wide import (
    ORDER_HEADERS,
    ORDER_LINES,
    WIDE_TABLE,
    build_order_headers,
    wide_rows,
)
from tillhouse.scratch import materialize
from tillhouse.session import map_concurrently
from tillhouse.sources import Source
from tillhouse.warehouse import Layer, Layout, Table, Warehouse

# Open versions have a null valid_to, so they are partitioned separately and snapshots never read or rewrite closed ones.
HISTORY_LAYOUT = Layout("valid_to", monthly=True)
_TIMESTAMP_COLUMN = "updated_at"


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension that tracks ``attributes`` by ``key``, sourced from a staging table or the wide table.

    Versions are timestamped with the row's ``updated_at``, or with the run time if ``stamped_by_run``. A later
    timestamp opens a new version; with ``changes_only``, an attribute must also have changed. ``renamed`` maps
    attribute names to source column names where they differ.
    """

    name: str
    origin: str
    key: str
    attributes: Sequence[str]
    stamped_by_run: bool = False
    changes_only: bool = False
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def origin_columns(self) -> list[str]:
        return [self.key, *(self.renamed.get(name, name) for name in self.attributes)]

    def members(self, source_df: DataFrame, run_at: datetime) -> DataFrame:
        """Return one row per key in ``source_df``, with its attributes and ``updated_at``."""
        updated_at = timestamp(run_at) if self.stamped_by_run else _TIMESTAMP_COLUMN
        df = source_df.select(*self.origin_columns, updated_at).toDF(
            self.key, *self.attributes, _TIMESTAMP_COLUMN
        )
        df = df.filter(f"{self.key} IS NOT NULL")
        return df.distinct() if self.origin == WIDE_TABLE else df


DIM_CUSTOMERS = Dimension(
    "dim_customers",
    WIDE_TABLE,
    "customer_id",
    ("first_name", "last_name"),
    stamped_by_run=True,
    renamed={"first_name": "customer_first_name", "last_name": "customer_last_name"},
)
DIM_ORDERS = Dimension(
    "dim_orders",
    WIDE_TABLE,
    "order_id",
    ("order_date", "order_status", "customer_id", "store_id", "employee_id"),
    stamped_by_run=True,
)
DIM_PRODUCTS = Dimension(
    "dim_products",
    "products",
    "product_id",
    ("product_name", "category", "sub_category", "brand", "unit_price", "is_active"),
)
DIM_STORES = Dimension(
    "dim_stores",
    "stores",
    "store_id",
    ("store_name", "city", "state", "region", "store_type"),
)
DIM_EMPLOYEES = Dimension(
    "dim_employees",
    "employees",
    "employee_id",
    ("first_name", "last_name", "store_id", "role", "is_active"),
)
DIMENSIONS = (DIM_CUSTOMERS, DIM_ORDERS, DIM_PRODUCTS, DIM_STORES, DIM_EMPLOYEES)


@dataclass(frozen=True)
class SnapshotResult:
    """Version counts for one dimension: opened and closed by the run, and total and open after it."""

    table_name: str
    opened: int
    closed: int
    row_count: int
    open_rows: int


def history_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(Layer.GOLD, name, HISTORY_LAYOUT)


def build_dimension_sources(
    source: Source, dimensions: Sequence[Dimension]
) -> dict[str, DataFrame]:
    """Build the inputs for ``dimensions`` directly from the valid rows of ``source``, keyed by table name.

    The required wide table columns are joined once for all dimensions, at order grain when that is sufficient.
    """
    source_dfs = build_cleaned_tables(
        source, {dimension.origin for dimension in dimensions} - {WIDE_TABLE}
    )
    if wide_dimensions := [
        dimension for dimension in dimensions if dimension.origin == WIDE_TABLE
    ]:
        columns = sorted(
            {name for dimension in wide_dimensions for name in dimension.origin_columns}
        )
        is_order_grain = {*columns} <= ORDER_HEADERS.columns.keys()
        key = wide_dimensions[0].key
        df = (
            build_order_headers(source, *columns)
            if is_order_grain
            else wide_rows(source, ORDER_LINES.select(*columns))
        )
        if len(wide_dimensions) > 1:
            source_dfs[WIDE_TABLE] = materialize(df)
        elif is_order_grain and key == ORDERS.key:
            # The key is not skewed, so one shuffle serves both deduplication and the join with the history table.
            source_dfs[WIDE_TABLE] = df.repartition(key)
        else:
            source_dfs[WIDE_TABLE] = enable_skew_split(df, key)
    return source_dfs


def snapshot_dimensions(
    warehouse: Warehouse,
    source_dfs: Mapping[str, DataFrame],
    run_at: datetime,
    dimensions: Iterable[Dimension],
) -> list[SnapshotResult]:
    """Update each dimension's history with the current state of its source. Reruns are idempotent."""

    def snapshot_dimension(dimension: Dimension) -> SnapshotResult:
        table = history_table(warehouse, dimension.name)
        members_df = dimension.members(source_dfs[dimension.origin], run_at)
        rows_before = table.row_count
        open_before = table.undated_count
        if table.exists:
            tracked_columns = dimension.attributes if dimension.changes_only else ()
            table.extend_undated(
                apply_scd2_changes(
                    table.read_undated(),
                    members_df,
                    dimension.key,
                    _TIMESTAMP_COLUMN,
                    tracked_columns,
                )
            )
        else:
            table.overwrite(
                build_initial_versions(members_df, dimension.key, _TIMESTAMP_COLUMN)
            )
        opened = table.row_count - rows_before
        closed = opened - (table.undated_count - open_before)
        return SnapshotResult(
            dimension.name, opened, closed, table.row_count, table.undated_count
        )

    return map_concurrently(warehouse.spark, snapshot_dimension, dimensions)


def with_version_ids(
    fact_df: DataFrame,
    time_column: str,
    warehouse: Warehouse,
    dimensions: Iterable[Dimension],
    extend_first: bool = False,
) -> DataFrame:
    """Add each dimension's surrogate key (``scd_id``) as of ``time_column``, named ``store_scd_id`` and so on.

    Unlike the natural key, the surrogate key never fans out fact rows in a join. History starts at the first
    run, so earlier facts get null, or the first version if ``extend_first`` is set.
    """
    for dimension in dimensions:
        history_df = history_table(warehouse, dimension.name).read()
        id_column = dimension.key.replace("_id", "_scd_id")
        fact_df = as_of_join(
            fact_df,
            history_df,
            dimension.key,
            time_column,
            {id_column: "scd_id"},
            extend_first=extend_first,
        )
    return fact_df
