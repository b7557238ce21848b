"""Read a warehouse layer as a source for downstream jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.files import HadoopFileSystem
from tillhouse.functions.times import timestamp
from tillhouse.model import ORDERS, REVIEWS, SourceTable
from tillhouse.session import create_small_dataframe
from tillhouse.sources.base import Source
from tillhouse.sources.feed import ChangeFeed
from tillhouse.warehouse import Layer, Warehouse


@dataclass(frozen=True)
class StoredSource:
    """Reads the operational tables stored in a warehouse ``layer``. A missing reviews table is treated as empty."""

    warehouse: Warehouse
    layer: str

    def rows(self, table: SourceTable, after: datetime | None = None) -> DataFrame:
        stored_table = self.warehouse.copy_of(self.layer, table)
        if table is REVIEWS and not stored_table.exists:
            return create_small_dataframe(self.warehouse.spark, [], table.ddl)
        if after is None:
            return stored_table.read()
        if stored_table.layout.time_column == table.cursor:
            return stored_table.read_between(after + datetime.resolution)
        return stored_table.read().filter(F.col(table.cursor) > timestamp(after))


def open_source(
    spark: SparkSession,
    folder: str,
    layers: Sequence[str] = (Layer.BRONZE, Layer.OPERATIONAL),
) -> Source:
    """Open the first of ``layers`` in ``folder`` that has an orders table, or else open ``folder`` as a change feed."""
    fs = HadoopFileSystem(spark, folder)
    for layer in layers:
        if ORDERS.name in fs.names(f"{folder}/{layer}"):
            return StoredSource(Warehouse(spark, folder), layer)
    return ChangeFeed(spark, folder)
