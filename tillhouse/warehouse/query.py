"""Ad-hoc SQL over a warehouse or a sandbox."""

import re
from threading import Lock

from pyspark.sql import DataFrame

from tillhouse.warehouse.contents import Layout
from tillhouse.warehouse.layers import Layer, Warehouse
from tillhouse.warehouse.sandbox import Sandbox

# Temporary views are session-scoped, so a lock prevents name collisions between concurrent queries.
_TEMP_VIEW_LOCK = Lock()
_TABLE_NAME_PATTERN = re.compile(
    rf"(?:({'|'.join(set(Layer) - {Layer.SAVED})})_)?([a-z][a-z0-9_]*)"
)


def run_sql(
    target: Warehouse | Sandbox, query: str, into: str | None = None
) -> DataFrame:
    """Run a Spark SQL query that references tables as ``<layer>_<name>``, such as ``gold_fact_orders``.

    The query is wrapped in a subquery, so Spark rejects DDL and DML statements. In a sandbox, ``into`` saves the
    result as a table that later queries can reference by that name. It can create a new table or overwrite one, even
    one that the query reads. Passing ``into`` with a warehouse raises ``PermissionError``.
    """
    if into is not None and not isinstance(target, Sandbox):
        raise PermissionError(
            f"{target.location} is production; results can be stored only in a sandbox"
        )
    warehouse = target.open() if isinstance(target, Sandbox) else target
    if into is None:
        return _execute_query(warehouse, query)
    if not (name_match := _TABLE_NAME_PATTERN.fullmatch(into.lower())):
        raise ValueError(
            f"{into!r} is no table name: use letters, digits and underscores"
        )
    result_df = _execute_query(warehouse, query)
    table_id = (name_match[1] or Layer.SAVED, name_match[2])
    layout = warehouse.table(*table_id).layout
    table = warehouse.table(
        *table_id,
        (
            layout
            if (layout.time_column, "timestamp_ntz") in result_df.dtypes
            else Layout()
        ),
    )
    table.overwrite(result_df)
    return table.read()


def _execute_query(warehouse: Warehouse, query: str) -> DataFrame:
    spark = warehouse.spark
    tables = warehouse.tables()
    views = {
        name if layer == Layer.SAVED else f"{layer}_{name}": table
        for (layer, name), table in tables.items()
    }
    # Reading a table triggers a file listing, so skip tables whose names do not appear in the query.
    referenced_views = [view for view in views if view.lower() in query.lower()]
    with _TEMP_VIEW_LOCK:
        created_views = []
        try:
            for view in referenced_views:
                views[view].read().createTempView(view)
                created_views.append(view)
            return spark.sql(f"SELECT * FROM (\n{query.strip().rstrip(';')}\n)")
        finally:
            for view in created_views:
                spark.catalog.dropTempView(view)
