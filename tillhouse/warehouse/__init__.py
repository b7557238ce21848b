"""Warehouse tables stored as plain Parquet and identified by layer and name."""

from tillhouse.warehouse.contents import Layout
from tillhouse.warehouse.layers import Layer, Warehouse, scratch_warehouse
from tillhouse.warehouse.table import Table

__all__ = ["Layer", "Layout", "Table", "Warehouse", "scratch_warehouse"]
