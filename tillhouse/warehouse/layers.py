"""Warehouse layers and table lookup. Tables are stored at ``<location>/<layer>/<name>``."""

from enum import StrEnum

from pyspark.sql import SparkSession

from tillhouse.files import HadoopFileSystem
from tillhouse.model import SourceTable
from tillhouse.scratch import create_scratch_folder
from tillhouse.warehouse.contents import Layout
from tillhouse.warehouse.table import Table


class Layer(StrEnum):
    OPERATIONAL = "operational"  # source tables, when loaded from files or sampled
    BRONZE = "bronze"  # raw ingested rows
    STAGING = "staging"  # cleaned rows
    WIDE = "wide"  # denormalized order lines
    GOLD = "gold"  # history, fact and aggregate tables
    QUARANTINE = "quarantine"  # rejected rows, with the rejection reason
    STATE = "state"  # streaming state persisted between batches
    SAVED = "saved"  # query results saved by users in a sandbox


class Warehouse:
    """Provides access to the tables under ``location``. All state is stored in that folder, not on this object."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def table(self, layer: str, name: str, layout: Layout | None = None) -> Table:
        """Return a handle to the table's current version. The table need not exist yet."""
        return Table(self.spark, f"{self.location}/{Layer(layer)}/{name}", layout)

    def copy_of(self, layer: str, source: SourceTable) -> Table:
        """Return the table that stores ``source`` in ``layer``, using its cursor as the time column."""
        name = source.target if layer == Layer.BRONZE and source.target else source.name
        return self.table(layer, name, Layout(source.cursor, source.monthly))

    def tables(self) -> dict[tuple[str, str], Table]:
        """Return all existing tables, keyed by layer and name."""
        return {
            table_id: table
            for table_id, table in self._table_folders().items()
            if table.exists
        }

    def obsolete_paths(self) -> list[str]:
        """List folders and files that no current table references, for a retention job to delete."""
        return [
            path
            for table in self._table_folders().values()
            for path in table.obsolete_paths()
        ]

    def _table_folders(self) -> dict[tuple[str, str], Table]:
        fs = HadoopFileSystem(self.spark, self.location)
        return {
            (layer.value, name): self.table(layer, name)
            for layer in Layer
            for name in fs.names(f"{self.location}/{layer}")
        }


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse that is deleted when the application exits."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))
