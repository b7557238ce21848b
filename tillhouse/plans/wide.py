"""Denormalized wide table: one row per order line, joined to its order, customer, store, employee and product."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from tillhouse.functions.money import line_amount_sql
from tillhouse.model import ORDER_ITEMS, ORDERS
from tillhouse.operators.join_spec import Join, JoinSpec
from tillhouse.plans.staging import STAGING_MODELS, build_cleaned_tables
from tillhouse.sources import Source
from tillhouse.sources.feed import without_id_repartitioning
from tillhouse.warehouse import Layer, Layout, Table, Warehouse

WIDE_TABLE = "obt"

# Select ids from the lookup side, so an unmatched foreign key becomes null and the quality gate catches it.
ORDER_LINES = JoinSpec(
    table="orders",
    alias="header",
    joins=(
        Join(
            "customers",
            "customer",
            "header.customer_id = customer.customer_id",
            lookup=True,
        ),
        Join("stores", "store", "header.store_id = store.store_id", lookup=True),
        Join(
            "employees",
            "employee",
            "header.employee_id = employee.employee_id",
            lookup=True,
        ),
        Join("order_items", "line", "header.order_id = line.order_id", type="inner"),
        Join(
            "products", "product", "line.product_id = product.product_id", lookup=True
        ),
    ),
    columns={
        "order_id": "header.order_id",
        "order_date": "header.order_date",
        "order_status": "header.order_status",
        "customer_id": "customer.customer_id",
        "customer_first_name": "customer.first_name",
        "customer_last_name": "customer.last_name",
        "store_id": "store.store_id",
        "store_name": "store.store_name",
        "employee_id": "employee.employee_id",
        "order_item_id": "line.order_item_id",
        "quantity": "line.quantity",
        "unit_price": "line.unit_price",
        # Recompute with the staging formula to avoid shuffling this high-precision decimal column.
        "line_amount": line_amount_sql("line"),
        "product_id": "product.product_id",
        "product_name": "product.product_name",
        "product_category": "product.category",
    },
)

# The same orders at order grain: a semi join checks that order lines exist without fanning out.
ORDER_HEADERS = replace(
    ORDER_LINES,
    joins=tuple(
        replace(join, type="semi") if join.alias == "line" else join
        for join in ORDER_LINES.joins[:-1]
    ),
    columns={
        name: expr
        for name, expr in ORDER_LINES.columns.items()
        if not expr.startswith(("line.", "product."))
    },
)


def wide_table(warehouse: Warehouse) -> Table:
    return warehouse.table(Layer.WIDE, WIDE_TABLE)


def build_wide_table(
    warehouse: Warehouse,
    staged_dfs: Mapping[str, DataFrame],
    spec: JoinSpec = ORDER_LINES,
) -> Table:
    """Join ``staged_dfs`` according to ``spec`` and overwrite the wide table with the result.

    Each file is sorted by ``order_date``, if the spec has it, so incremental fact loads read only the last pages.
    """
    sort_columns = [name for name in spec.columns if name == "order_date"]
    table = warehouse.table(Layer.WIDE, WIDE_TABLE, Layout(*sort_columns))
    table.overwrite(spec.build(staged_dfs), order=sort_columns)
    return table


def wide_rows(source: Source, spec: JoinSpec = ORDER_LINES) -> DataFrame:
    """Join the valid rows of ``source`` according to ``spec``, without writing the result."""
    return spec.build(build_cleaned_tables(source, spec.tables))


def build_order_headers(source: Source, *columns: str) -> DataFrame:
    """Build the given ``columns`` of ``ORDER_HEADERS`` from the valid rows of ``source``.

    Each order matches at most one distinct id from its lines, so that join has no skew to split and preserves the
    partitioning of orders. Order lines keep their input partitioning, so each task shuffles few distinct ids.
    """
    spec = ORDER_HEADERS.select(*columns)
    sources = {ORDERS.name: source, ORDER_ITEMS.name: without_id_repartitioning(source)}
    tables = {
        name: STAGING_MODELS[name].valid_rows(table_source)
        for name, table_source in sources.items()
    }
    return spec.build(
        tables | build_cleaned_tables(source, spec.tables - tables.keys())
    )
