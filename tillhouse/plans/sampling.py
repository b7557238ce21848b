"""Sample the operational tables while preserving referential integrity, for development and experiments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import hash_bucket
from tillhouse.model import (
    CUSTOMERS,
    EMPLOYEES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    SourceTable,
)
from tillhouse.operators.joins import select_distinct_keys
from tillhouse.session import run_concurrently
from tillhouse.sources import Source
from tillhouse.warehouse import Layer, Warehouse

_SAMPLE_HASH_BITS = 53


def write_customer_sample(
    source: Source, target: Warehouse, fraction: float, seed: int = 0
) -> None:
    """Write a ``fraction`` of the customers and their related rows to the operational layer.

    This includes their orders and order lines, and the products, employees and stores those rows reference, so any
    foreign key that resolves in ``source`` also resolves in the sample. Customers are sampled by a hash of their id,
    so the sample is deterministic across runs, row orderings and task retries.
    """

    def write_table(table: SourceTable, df: DataFrame) -> DataFrame:
        target_table = target.copy_of(Layer.OPERATIONAL, table)
        target_table.overwrite(df)
        return target_table.read()

    def write_related_rows(
        table: SourceTable, join_key: str, related_df: DataFrame
    ) -> DataFrame:
        df = source.rows(table)
        return write_table(
            table,
            df.join(
                select_distinct_keys(related_df, join_key), join_key, "left_semi"
            ).select(df.columns),
        )

    bucket = hash_bucket(CUSTOMERS.key, F.lit(seed), bits=_SAMPLE_HASH_BITS)
    customers_df = write_table(
        CUSTOMERS,
        source.rows(CUSTOMERS).filter(bucket < int(fraction * 2**_SAMPLE_HASH_BITS)),
    )
    orders_df = write_related_rows(ORDERS, "customer_id", customers_df)

    def write_order_items_and_products() -> None:
        write_related_rows(
            PRODUCTS,
            "product_id",
            write_related_rows(ORDER_ITEMS, "order_id", orders_df),
        )

    def write_employees_and_stores() -> None:
        employees_df = write_related_rows(EMPLOYEES, "employee_id", orders_df)
        write_related_rows(
            STORES,
            "store_id",
            orders_df.select("store_id").union(employees_df.select("store_id")),
        )

    run_concurrently(
        target.spark, write_order_items_and_products, write_employees_and_stores
    )
