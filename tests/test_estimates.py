"""Check that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import product
from random import Random

import pytest

from tests.feeds import version, write_feed
from tillhouse.analytics.customers import approx_distinct_customers
from tillhouse.analytics.revenue import approx_order_value_quantiles

LARGE_ORDER_STORE_ID = 99


@pytest.fixture(scope="module")
def sales():
    rng, sales = Random(9), []
    for order_id in range(40_000):
        store_id = rng.choice([1, 1, 1, 2, None, rng.randrange(3, 100)])
        order = {
            "order_id": order_id,
            "store_id": store_id,
            "customer_id": rng.choice(
                [None, 7, *(rng.randrange(30_000) for _ in range(4))]
            ),
            "order_date": rng.choice(
                [None, *[datetime(2026, 1, 31, 23, 59), datetime(2026, 2, 1)] * 9]
            ),
        }
        quantity = (
            2**31 - 1
            if store_id == LARGE_ORDER_STORE_ID
            else rng.choice([0, 1, 1, 2, 3])
        )
        cents = rng.randrange(1, 10**10 if store_id == LARGE_ORDER_STORE_ID else 5000)
        sales.append(
            version(
                **order,
                order_item_id=order_id,
                quantity=quantity,
                unit_price=Decimal(cents) / 100,
            )
        )
    return sales


@pytest.fixture(scope="module")
def folder(sales, tmp_path_factory):
    return write_feed(
        tmp_path_factory.mktemp("feed"), {"orders": sales, "order_items": sales}
    )


def test_approx_distinct_customers_is_within_tolerance_for_all_grouping_sets(
    spark, sales, folder
):
    customers_by_group = defaultdict(list)
    for sale in sales:
        if sale["quantity"] and None not in (
            sale["store_id"],
            sale["customer_id"],
            sale["order_date"],
        ):
            for group in product(
                [sale["store_id"], None],
                [sale["order_date"].date().replace(day=1), None],
            ):
                customers_by_group[group].append(sale["customer_id"])

    rows = approx_distinct_customers(spark, folder).collect()
    assert {(row.store_id, row.order_month): row.orders for row in rows} == {
        g: len(ids) for g, ids in customers_by_group.items()
    }
    for row in rows:
        exact_count = len(set(customers_by_group[row.store_id, row.order_month]))
        assert abs(row.customers - exact_count) <= max(0.03 * exact_count, 1)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, sales, folder
):
    values_by_store = defaultdict(list)
    for sale in sales:
        if sale["quantity"]:
            values_by_store[sale["store_id"]].append(
                sale["quantity"] * sale["unit_price"]
            )

    rows = approx_order_value_quantiles(spark, folder).collect()
    assert {row.store_id: row.orders for row in rows} == {
        store_id: len(values) for store_id, values in values_by_store.items()
    }
    for row in rows:
        sorted_values = sorted(values_by_store[row.store_id])
        tolerance = 0.001 * row.orders + 1
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = bisect_left(sorted_values, estimate) + 1
            max_rank = bisect_right(sorted_values, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * row.orders <= max_rank + tolerance
