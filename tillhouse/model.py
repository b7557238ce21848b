"""Schemas, primary keys and foreign keys of the retail chain's operational tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class SourceTable:
    """Schema and ingestion settings for one operational table.

    ``columns`` maps names to Spark SQL types and ``parents`` maps foreign keys to the tables they
    reference. ``cursor`` is the timestamp column used for incremental ingestion. ``target`` overrides the
    table name in bronze. Copies of a ``monthly`` table are partitioned by month of the cursor, which suits
    large tables whose old rows rarely change.
    """

    name: str
    key: str
    columns: Mapping[str, str]
    parents: Mapping[str, "SourceTable"] = field(default_factory=dict)
    cursor: str = "updated_at"
    target: str | None = None
    monthly: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def attributes(self) -> list[str]:
        """Names of the non-key columns."""
        return [name for name in self.columns if name != self.key]


CUSTOMERS = SourceTable(
    "customers",
    key="customer_id",
    columns={
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "phone": "string",
        "signup_date": "date",
        "loyalty_tier": "string",
        "updated_at": "timestamp_ntz",
    },
)

STORES = SourceTable(
    "stores",
    key="store_id",
    columns={
        "store_id": "bigint",
        "store_name": "string",
        "city": "string",
        "state": "string",
        "region": "string",
        "store_type": "string",
        "opened_date": "date",
        "updated_at": "timestamp_ntz",
    },
)

PRODUCTS = SourceTable(
    "products",
    key="product_id",
    columns={
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "sub_category": "string",
        "brand": "string",
        "unit_price": "decimal(10,2)",
        "is_active": "boolean",
        "updated_at": "timestamp_ntz",
    },
)

EMPLOYEES = SourceTable(
    "employees",
    key="employee_id",
    columns={
        "employee_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "store_id": "bigint",
        "role": "string",
        "hire_date": "date",
        "is_active": "boolean",
        "updated_at": "timestamp_ntz",
    },
    parents={"store_id": STORES},
)

ORDERS = SourceTable(
    "orders",
    key="order_id",
    columns={
        "order_id": "bigint",
        "customer_id": "bigint",
        "store_id": "bigint",
        "employee_id": "bigint",
        "order_date": "timestamp_ntz",
        "order_status": "string",
        "updated_at": "timestamp_ntz",
    },
    parents={"customer_id": CUSTOMERS, "store_id": STORES, "employee_id": EMPLOYEES},
    monthly=True,
)

ORDER_ITEMS = SourceTable(
    "order_items",
    key="order_item_id",
    columns={
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": "decimal(10,2)",
        "updated_at": "timestamp_ntz",
    },
    parents={"order_id": ORDERS, "product_id": PRODUCTS},
    monthly=True,
)

# Reviews are ingested from files, not from the database. review_id is nullable and repeats when a review is redelivered.
REVIEWS = SourceTable(
    "reviews",
    key="review_id",
    columns={
        "review_id": "bigint",
        "product_id": "bigint",
        "customer_id": "bigint",
        "rating": "int",
        "review_text": "string",
        "review_date": "date",
        "landed_at": "timestamp_ntz",
    },
    parents={"product_id": PRODUCTS, "customer_id": CUSTOMERS},
    cursor="landed_at",
    monthly=True,
)

# Schema of a review file. Records that match on all of these columns are duplicates of the same review.
REVIEW_FIELDS = {
    name: data_type
    for name, data_type in REVIEWS.columns.items()
    if name != REVIEWS.cursor
}

# Listed in dependency order: parent tables come before the tables that reference them.
OPERATIONAL_TABLES = (CUSTOMERS, STORES, PRODUCTS, EMPLOYEES, ORDERS, ORDER_ITEMS)
PARENT_TABLES = tuple(
    dict.fromkeys(
        parent for table in OPERATIONAL_TABLES for parent in table.parents.values()
    )
)
