"""SCD Type 2 product history, built from the change stream instead of snapshots."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.conditions import null_safe_equal
from tillhouse.model import PRODUCTS
from tillhouse.operators.history import build_history_from_changes
from tillhouse.plans.dimensions import DIM_PRODUCTS, history_table
from tillhouse.sources.feed import VISIBLE_AT, ChangeFeed
from tillhouse.streaming.batch import MicroBatch
from tillhouse.streaming.job import FeedJob
from tillhouse.warehouse import Table, scratch_warehouse


class ProductHistory(FeedJob):
    """Maintains one version per product and ``updated_at``. A late version splits the validity interval it falls in."""

    name = "product_history"
    tables = (PRODUCTS,)

    def output(self) -> Table:
        return history_table(self.warehouse, self.name)

    def update(self, batch: MicroBatch, changes: DataFrame) -> None:
        table = self.output()
        version_key = [PRODUCTS.key, "valid_from"]
        new_versions = changes.selectExpr(
            "*", "updated_at AS valid_from", "CAST(NULL AS timestamp_ntz) AS valid_to"
        )
        stored_history = batch.stored(
            table, changes.select(PRODUCTS.key), like=new_versions
        )
        rebuilt_history = build_history_from_changes(
            new_versions.union(stored_history),
            PRODUCTS.key,
            PRODUCTS.cursor,
            VISIBLE_AT,
        )
        is_unchanged = null_safe_equal(
            "rebuilt", "stored", [*version_key, "valid_to", VISIBLE_AT]
        )
        table.merge(
            rebuilt_history.alias("rebuilt").join(
                stored_history.alias("stored"), is_unchanged, "left_anti"
            ),
            version_key,
        )


def stream_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed's product changes into an SCD Type 2 history table."""
    history = ProductHistory(
        ChangeFeed(spark, folder), scratch_warehouse(spark)
    ).catch_up()
    return history.select(
        PRODUCTS.key, *DIM_PRODUCTS.attributes, "valid_from", "valid_to"
    )
