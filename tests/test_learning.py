"""Test that models beat naive baselines on held-out data, handle edge cases, and avoid target leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest

from tests.feeds import version, write_feed
from tests.support import to_multiset, connect_duckdb
from tillhouse.defaults import PREDICT_FROM
from tillhouse.learning.demand import store_demand_forecast
from tillhouse.learning.ratings import review_rating_from_text
from tillhouse.learning.recommendations import product_recommendations, recommend
from tillhouse.learning.segments import customer_segments
from tillhouse.learning.void_risk import order_void_risk
from tillhouse.session import create_small_dataframe

BEFORE = datetime(2026, 1, 31, 23, 59)
AFTER = datetime(2026, 2, 1)
SOLD_LINES_SQL = """
    FROM (SELECT DISTINCT ON (order_item_id) * FROM src_order_items ORDER BY visible_at DESC)
    JOIN (SELECT DISTINCT ON (order_id) * FROM src_orders ORDER BY visible_at DESC) USING (order_id)
    WHERE quantity > 0 AND unit_price > 0
"""


@pytest.fixture(scope="module")
def trade(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(params=["odd rows", "a year of trade"])
def folder(request, odd_feed, trade) -> str:
    return odd_feed if request.param == "odd rows" else trade


def query_sold_lines(data_dir, columns, condition):
    return (
        connect_duckdb(data_dir)
        .sql(f"SELECT {columns} {SOLD_LINES_SQL} AND {condition} GROUP BY ALL")
        .fetchall()
    )


@pytest.mark.parametrize(
    "job",
    [
        customer_segments,
        product_recommendations,
        store_demand_forecast,
        order_void_risk,
        review_rating_from_text,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_feed(tmp_path, {})).collect() == []


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(spark, folder):
    rows = customer_segments(spark, folder).collect()
    rfm_sql = "DATE '2026-03-01' - max(order_date)::DATE, count(DISTINCT order_id), sum(quantity::HUGEINT * unit_price)"
    expected = query_sold_lines(
        folder,
        f"customer_id, {rfm_sql}",
        "customer_id IS NOT NULL AND order_date < '2026-03-02'",
    )
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)

    points = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row.segment for row in rows])
    distances = np.stack(
        [
            ((points - points[segments == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(5)
        ],
        axis=1,
    )
    assert distances[np.arange(len(rows)), segments].sum() <= 0.4 * (points**2).sum()
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95


@pytest.mark.parametrize("quantities", [[1], [1, 1, 1], [1, 1, 9]])
def test_identical_customers_share_segment_in_small_datasets(
    spark, tmp_path, quantities
):
    rows = [
        version(
            order_id=i,
            order_item_id=i,
            customer_id=i,
            order_date=BEFORE,
            quantity=units,
            unit_price=Decimal(1),
        )
        for i, units in enumerate(quantities)
    ]
    result = customer_segments(
        spark, write_feed(tmp_path, {"orders": rows, "order_items": rows})
    )
    assert sorted(to_multiset(result.select("segment")).values()) == sorted(
        Counter(quantities).values()
    )


@pytest.mark.parametrize("places", [3, 10])
def test_recommendations_match_brute_force_scoring(spark, places):
    rng, prior = Random(10), 5.0
    categories = {
        product: rng.choice(["", "tea", "jam", "all"]) for product in range(40)
    }
    purchased = {
        c: set(rng.choices(range(40), range(1, 41), k=rng.randrange(1, 25)))
        for c in range(60)
    }
    purchased |= {60: set(categories), 61: set(categories) - {0, 1}}
    rows = [
        (customer, product, categories[product])
        for customer in purchased
        for product in purchased[customer]
    ]
    purchases_df = create_small_dataframe(
        spark, rows, "customer_id bigint, product_id bigint, category string"
    )

    buyer_counts = Counter(row[1] for row in rows)
    category_counts = Counter(row[2] for row in rows)
    expected = []
    for customer, products in purchased.items():
        affinity = Counter(categories[product] for product in products)
        scores = {
            p: buyer_counts[p] * (affinity[c] / category_counts[c] + prior / len(rows))
            for p, c in categories.items()
        }
        top_products = sorted(
            set(categories) - products, key=lambda p: (-scores[p], p)
        )[:places]
        expected += [
            (customer, i, p, scores[p] / (len(products) + prior))
            for i, p in enumerate(top_products, 1)
        ]
    assert to_multiset(recommend(purchases_df, places, prior)) == to_multiset(expected)


def test_recommendations_beat_popularity_baseline(spark, trade):
    non_null_keys = "customer_id IS NOT NULL AND product_id IS NOT NULL"
    train = set(
        query_sold_lines(
            trade,
            "customer_id, product_id",
            f"{non_null_keys} AND order_date < '{AFTER}'",
        )
    )
    holdout = set(
        query_sold_lines(
            trade,
            "customer_id, product_id",
            f"{non_null_keys} AND order_date >= '{AFTER}'",
        )
    )
    buyer_counts = Counter(product for _, product in train)
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = set()
    for customer in {customer for customer, _ in train}:
        candidates = (
            (customer, product)
            for product in best_sellers
            if (customer, product) not in train
        )
        baseline |= {pair for pair, _ in zip(candidates, range(10))}

    recommended = {
        (row.customer_id, row.product_id)
        for row in product_recommendations(spark, trade).collect()
    }
    assert len(recommended) == len(baseline) and not recommended & train
    assert len(recommended & holdout) >= 1.5 * len(baseline & holdout)


def test_forecast_beats_seasonal_naive_baseline(spark, trade):
    daily = query_sold_lines(
        trade,
        "store_id, order_date::DATE, sum(quantity)",
        "store_id IS NOT NULL AND order_date IS NOT NULL",
    )
    units = defaultdict(int, {(store, day): total for store, day, total in daily})
    stores = {store for store, day in units if day < PREDICT_FROM}
    days = [PREDICT_FROM + timedelta(days=n) for n in range(28)]
    rows = store_demand_forecast(spark, trade).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (store, day, units[store, day]) for store in stores for day in days
    )

    actual, forecast = np.array([row[2:] for row in rows]).T
    baseline = [
        units[
            r.store_id,
            PREDICT_FROM + timedelta((r.forecast_day - PREDICT_FROM).days % 7 - 7),
        ]
        for r in rows
    ]
    assert ((actual - forecast) ** 2).sum() < 0.8 * ((actual - baseline) ** 2).sum()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.15)


def test_forecast_captures_weekly_seasonality_and_is_robust_to_outliers(
    spark, tmp_path
):
    def seasonal_units(day):
        return 40 if day.weekday() == 5 else 10

    days = [AFTER + timedelta(days=n) for n in range(-300, 0)]
    sales = [
        (store, day, seasonal_units(day))
        for store in range(1, 9)
        for day in days[-21 if store == 8 else 0 :]
    ]
    sales += [
        (1, days[-100], 2**31 - 1),
        (2, AFTER, 10**6),
        (9, datetime(2001, 1, 1), 5),
        (10, AFTER, 5),
    ]
    rows = [
        version(
            order_id=i,
            order_item_id=i,
            store_id=store,
            order_date=day,
            quantity=units,
            unit_price=Decimal(1),
        )
        for i, (store, day, units) in enumerate(sales)
    ]
    forecast = store_demand_forecast(
        spark, write_feed(tmp_path, {"orders": rows, "order_items": rows})
    ).collect()
    assert {row.store_id for row in forecast} == set(range(1, 10))
    for row in forecast:
        assert row.forecast_units == pytest.approx(
            0 if row.store_id == 9 else seasonal_units(row.forecast_day), rel=0.1
        )


def test_forecast_uses_both_years_of_history(spark, tmp_path):
    def run_forecast(first_year_units):
        days = [(AFTER + timedelta(days=n), n < -365) for n in range(-730, 0)]
        sales = [
            (1, day, first_year_units if is_first_year else 10)
            for day, is_first_year in days
        ] + [(2, day, 10) for day, _ in days]
        sales += [(3, day, 10) for day, is_first_year in days if is_first_year]
        rows = [
            version(
                order_id=i,
                order_item_id=i,
                store_id=store,
                order_date=day,
                quantity=units,
                unit_price=Decimal(1),
            )
            for i, (store, day, units) in enumerate(sales)
        ]
        feed = write_feed(
            tmp_path / str(first_year_units), {"orders": rows, "order_items": rows}
        )
        return {
            row.store_id: row.forecast_units
            for row in store_demand_forecast(spark, feed, days=1).collect()
        }

    steady = run_forecast(10)
    high_first_year = run_forecast(90)
    assert steady[1] == pytest.approx(steady[2]) == pytest.approx(10, rel=0.1)
    assert high_first_year[1] > 1.5 * high_first_year[2] and 0.1 < steady[3] < 2


def test_void_risk_meets_auc_and_calibration_thresholds(spark, trade):
    scored = order_void_risk(spark, trade).toArrow().to_pandas()
    voided_count = scored.voided.sum()
    non_voided_count = (~scored.voided).sum()
    auc = (
        scored.risk.rank()[scored.voided].mean() - (voided_count + 1) / 2
    ) / non_voided_count
    assert auc >= 0.65
    assert scored.risk.mean() == pytest.approx(scored.voided.mean(), abs=0.015)


@pytest.mark.parametrize("voided_share", [0, 0.5])
def test_void_risk_avoids_target_leakage_and_handles_unseen_keys(
    spark, tmp_path, voided_share
):
    rng = Random(11)
    stores = [rng.choice([1, 2, None]) for _ in range(600)]
    train = [
        (
            store,
            BEFORE,
            "Voided" if store == 1 and rng.random() < voided_share else None,
        )
        for store in stores
    ]
    holdout = [
        (store, AFTER, status)
        for store in (1, 2, None, 77)
        for status in ("Voided", "VOIDED")
    ]
    orders = [
        version(order_id=i, store_id=store, order_date=order_date, order_status=status)
        for i, (store, order_date, status) in enumerate(
            [*holdout, *train, (1, None, "Voided")]
        )
    ]
    rows = sorted(
        order_void_risk(spark, write_feed(tmp_path, {"orders": orders})).collect()
    )
    risks = [row.risk for row in rows]
    assert [row.voided for row in rows] == [True, False] * 4
    assert risks[::2] == risks[1::2] and all(0 <= risk <= 1 for risk in risks)
    assert risks[0] == pytest.approx(voided_share, abs=0.15) and risks[2] < 0.1


def test_predicted_ratings_beat_mean_baseline(spark, trade):
    rows = review_rating_from_text(spark, trade).collect()
    assert all(1 <= row.predicted_rating <= 5 for row in rows)
    actual, predicted = np.array(
        [row[-2:] for row in rows if row.rating in range(1, 6)]
    ).T
    assert (
        np.abs(actual - predicted).mean() <= 0.6 * np.abs(actual - actual.mean()).mean()
    )


def test_predicted_rating_depends_only_on_full_review_text(spark, tmp_path):
    # These reviews are synthetic test data.
    train = [
        (i, date(2026, 1, 31), *[(5, "simply superb"), (2, "simply dire")][i % 2])
        for i in range(40)
    ]
    texts = ["superb", "  SUPERB ", "simply " * 5000 + "dire", "", "unheard of"]
    holdout = [(100 + i, PREDICT_FROM, 1, text) for i, text in enumerate(texts)]
    excluded = [(200, None, 3, "undated"), (201, PREDICT_FROM, 3, None)]
    reviews = [
        {
            "review_id": id_,
            "review_date": day,
            "rating": rating,
            "review_text": text,
            "landed_at": landed_at,
        }
        for id_, day, rating, text in [
            *train,
            *holdout,
            (105, date(2025, 1, 1), 9, "dire"),
            *excluded,
        ]
        for landed_at in (BEFORE, AFTER)
    ]
    rows = (
        review_rating_from_text(spark, write_feed(tmp_path, {"reviews": reviews}))
        .orderBy("review_id")
        .collect()
    )
    assert [row.predicted_rating for row in rows] == pytest.approx(
        [5, 5, 2, 3.5, 3.5, 2], abs=0.01
    )
    assert rows[0].predicted_rating == rows[1].predicted_rating
