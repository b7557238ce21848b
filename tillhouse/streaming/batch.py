"""Helpers for comparing a micro-batch against existing table rows."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.versions import get_first_per_key
from tillhouse.scratch import temporary
from tillhouse.session import union_all
from tillhouse.warehouse import Table


class MicroBatch(ExitStack):
    """Context manager for processing one micro-batch. Deletes its intermediate tables on exit."""

    def __init__(self, batch_id: int | None):
        super().__init__()
        self.number = batch_id

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for the rest of the batch."""
        return self.enter_context(temporary(df))

    def stored(self, table: Table, keys: DataFrame, like: DataFrame) -> DataFrame:
        """Look up ``keys`` in ``table``, selecting the columns of ``like``. A missing table is treated as empty."""
        return (
            self.keep(table.read_matching(keys).select(like.columns))
            if table.row_count
            else like.limit(0)
        )

    def superseding(
        self,
        incoming_df: DataFrame,
        tables: Sequence[Table],
        key: str,
        order_by: Column,
    ) -> DataFrame:
        """Return the first incoming row per ``key`` by ``order_by``, unless a row in ``tables`` ties or outranks it."""
        existing_dfs = [
            self.stored(table, incoming_df.select(key), like=incoming_df)
            for table in tables
        ]
        candidates = union_all(
            df.withColumn("_new", F.lit(df is incoming_df))
            for df in (incoming_df, *existing_dfs)
        )
        return (
            get_first_per_key(candidates, [key], order_by, "_new")
            .filter("_new")
            .drop("_new")
        )


def upsert_rows(existing_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Return ``updates_df`` plus the rows of ``existing_df`` that have no update for their ``key``."""
    return updates_df.unionByName(
        existing_df.join(updates_df.select(key), key, "left_anti")
    )
