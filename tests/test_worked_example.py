"""Test reports and audits against hand-calculated results for a small synthetic dataset."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.feeds import version, write_feed
from tests.support import to_multiset
from tillhouse.catalog import discover_jobs
from tillhouse.jobs.dimensions import fact_dimension_keys

JAN, FEB = date(2026, 1, 1), date(2026, 2, 1)
JAN_5 = datetime(2026, 1, 5)
JAN_10 = datetime(2026, 1, 10)
FEB_10 = datetime(2026, 2, 10)


def order(timestamp, *values):
    columns = (
        "order_id",
        "customer_id",
        "store_id",
        "employee_id",
        "order_date",
        "order_status",
    )
    return version(timestamp, **dict(zip(columns, values)))


def line(timestamp, line_id, order_id, product_id, quantity, price):
    ids = {"order_item_id": line_id, "order_id": order_id, "product_id": product_id}
    return version(timestamp, **ids, quantity=quantity, unit_price=Decimal(price))


def review(*values):
    return dict(
        zip(
            ("review_id", "product_id", "customer_id", "rating", "review_date"), values
        ),
        landed_at=FEB_10,
    )


# ID 9 is always an orphaned foreign key. Lines 1, 2 and 3 are the valid sales, with amounts 3, 3 and 5.
SHOP_FEED = {
    "customers": [
        version(customer_id=1, email="a@shop.invalid", loyalty_tier="Starter"),
        version(JAN_10, customer_id=1, email="a@shop.invalid", loyalty_tier="Plus"),
        version(customer_id=2, email=None),
        version(customer_id=3, email=""),
    ],
    "stores": [version(store_id=1, store_name="North")],
    "products": [
        version(
            product_id=1, product_name="Tea", category="Pantry", unit_price=Decimal(2)
        ),
        version(
            JAN_10,
            product_id=1,
            product_name="Tea",
            category="Drinks",
            unit_price=Decimal(3),
        ),
        version(
            product_id=2, product_name="Jam", category="Pantry", unit_price=Decimal(0)
        ),
    ],
    "employees": [
        version(employee_id=1, store_id=1, role="Cashier"),
        version(employee_id=2, store_id=9),
    ],
    "orders": [
        order(JAN_5, 1, 1, 1, 1, JAN_5, "Voided"),
        order(FEB_10, 2, 1, 1, 1, FEB_10, "Refunded"),
        order(JAN_5, 3, 2, 9, None, JAN_5, "Fulfilled"),
        order(FEB_10, 3, 9, 9, None, JAN_5, "Fulfilled"),
    ],
    "order_items": [
        line(JAN_5, 1, 1, 1, 2, "1.50"),
        line(JAN_5, 1, 1, 1, 2, "1.50"),
        line(FEB_10, 2, 2, 1, 1, 3),
        line(JAN_5, 3, 3, 2, 4, 1),
        line(FEB_10, 3, 3, 2, 5, 1),
        line(JAN_5, 4, 9, 1, 1, 7),
        line(JAN_5, 5, 1, 1, 0, 2),
        line(JAN_5, 6, 1, 1, 1, -1),
    ],
    "reviews": [
        *[review(1, 1, 1, 5, FEB)] * 2,
        review(2, 1, 3, 2, FEB),
        review(3, 9, 1, 0, None),
    ],
}
STAGED_ROW_COUNTS = {
    "customers": 3,
    "stores": 1,
    "products": 1,
    "employees": 2,
    "orders": 3,
    "order_items": 4,
}
EXPECTED = {
    "staging_checks": [
        *(
            (name, f"{name[:-1]}_id", "unique", row_count, 0, True)
            for name, row_count in STAGED_ROW_COUNTS.items()
        ),
        *(
            (name, f"{name[:-1]}_id", "not_null", row_count, 0, True)
            for name, row_count in STAGED_ROW_COUNTS.items()
        ),
        ("customers", "email", "not_null", 3, 1, False),
        ("products", "unit_price", "accepted_range", 1, 0, True),
        ("order_items", "quantity", "accepted_range", 4, 0, True),
        ("employees", "store_id", "relationships", 2, 1, False),
        ("orders", "customer_id", "relationships", 3, 1, False),
        ("order_items", "order_id", "relationships", 4, 1, False),
    ],
    "wide_table_checks": [
        ("order_item_id", "unique", 3, 0, True),
        ("order_item_id", "not_null", 3, 0, True),
        ("order_id", "not_null", 3, 0, True),
        ("customer_id", "not_null", 3, 1, False),
        ("product_id", "not_null", 3, 1, False),
    ],
    "fact_checks": [
        ("order_item_id", "unique", 2, 0, True),
        ("order_item_id", "not_null", 2, 0, True),
        ("order_id", "not_null", 2, 0, True),
        ("quantity", "accepted_range", 2, 0, True),
        ("line_amount", "accepted_range", 2, 0, True),
        ("customer_id", "relationships", 2, 1, False),
    ],
    "check_relationships_orphans": [
        ("employees", "store_id", 9, 1),
        ("orders", "customer_id", 9, 1),
        ("orders", "store_id", 9, 1),
        ("order_items", "order_id", 9, 1),
        ("reviews", "product_id", 9, 1),
    ],
    "layer_reconciliation": [
        (JAN, "in_fact", 1, 3),
        (JAN, "repeat", 1, 3),
        (JAN, "superseded", 1, 4),
        (JAN, "no_order", 1, 7),
        (JAN, "bad_quantity", 1, 0),
        (JAN, "bad_price", 1, -1),
        (FEB, "in_fact", 2, 8),
    ],
    "revenue_by_store_category": [
        (1, "North", "Drinks", 2, 3, 6),
        (None, None, None, 1, 5, 5),
    ],
    "markdown_by_category": [
        (JAN, "Pantry", 1, 1, 4, 3, 0.75),
        (FEB, "Drinks", 1, 0, 3, 3, 1),
    ],
    "revenue_by_tier_then_and_now": [
        ("Starter", "Plus", 1, 1, 3),
        ("Plus", "Plus", 1, 1, 3),
        (None, None, 1, 1, 5),
    ],
    "cohort_retention": [(JAN, 0, 2, 2, 1, 8), (JAN, 1, 1, 2, 0.5, 3)],
    "customer_value": [
        (1, 2, 6, JAN_5, FEB_10, 19, 4),
        (2, 0, 0, None, None, None, 1),
        (3, 0, 0, None, None, None, 1),
    ],
    "product_revenue_concentration": [(1, 1, 6, 6, 6 / 11), (2, 2, 5, 11, 1)],
    "employee_sales_ranking": [
        (JAN, 1, 1, "Cashier", 1, 1, 3, 1, 1),
        (FEB, 1, 1, "Cashier", 1, 0, 3, 1, 1),
    ],
    "product_reviews_and_sales": [
        (1, "Tea", 3, 6, 1, 2, 1, 3.5),
        (2, "Jam", 5, 5, 0, 0, 0, None),
    ],
    "reviews_verified_purchase": [
        (1, 1, 1, FEB, True, 1, 1, 27),
        (2, 1, 3, FEB, False, 0, None, None),
        (3, 9, 1, None, False, 0, None, None),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    return write_feed(tmp_path_factory.mktemp("shop"), SHOP_FEED)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, shop, name):
    assert to_multiset(discover_jobs()[name](spark, shop)) == to_multiset(
        EXPECTED[name]
    )


@pytest.mark.parametrize(
    ("extend_first", "with_a_customer"), [(False, [2]), (True, [1, 2])]
)
def test_first_dimension_version_is_backdated_only_with_extend_first(
    spark, shop, extend_first, with_a_customer
):
    """The customer's SCD history starts at the February run, which falls between their two orders."""
    lines_df = fact_dimension_keys(
        spark, shop, [datetime(2026, 2, 1), datetime(2026, 3, 1)], extend_first
    )
    assert to_multiset(
        lines_df.filter("customer_scd_id IS NOT NULL").select("order_item_id")
    ) == to_multiset(zip(with_a_customer))
