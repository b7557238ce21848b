"""Summary statistics for warehouse tables, computed from the stored data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE
from tillhouse.model import OPERATIONAL_TABLES
from tillhouse.plans.dimensions import DIMENSIONS
from tillhouse.plans.fact import FACT_KEY, FACT_TABLE
from tillhouse.plans.wide import WIDE_TABLE
from tillhouse.session import create_small_dataframe, union_all
from tillhouse.warehouse import Warehouse

_KEY_COLUMNS = {
    table.name: table.key for table in (*OPERATIONAL_TABLES, *DIMENSIONS)
} | {
    WIDE_TABLE: FACT_KEY,
    FACT_TABLE: FACT_KEY,
}
_INVENTORY_SCHEMA = f"layer string, table_name string, row_count bigint, id_count bigint, open_rows bigint, amount {TOTAL_TYPE}"


def inventory(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count and, where applicable, distinct keys, open SCD rows and total line amount."""
    summaries = [
        _summarise_table(layer, name, table.read())
        for (layer, name), table in warehouse.tables().items()
    ]
    return union_all(
        [create_small_dataframe(warehouse.spark, [], _INVENTORY_SCHEMA), *summaries]
    )


def _summarise_table(layer: str, table_name: str, df: DataFrame) -> DataFrame:
    key = _KEY_COLUMNS.get(table_name)
    measures = {
        "layer": f"'{layer}'",
        "table_name": f"'{table_name}'",
        "row_count": "count(*)",
        "id_count": f"count(DISTINCT {key})" if key in df.columns else "NULL",
        "open_rows": (
            "count_if(valid_to IS NULL)" if "valid_to" in df.columns else "NULL"
        ),
        "amount": (
            f"CAST(sum(line_amount) AS {TOTAL_TYPE})"
            if "line_amount" in df.columns
            else "NULL"
        ),
    }
    return df.agg(
        *(F.expr(f"{measure} AS {column}") for column, measure in measures.items())
    )
