"""Test that streaming jobs match their SQL definitions regardless of batching, arrival order and restarts."""

import os
from datetime import date, datetime, timedelta
from threading import Lock

import pytest
from pyspark.errors import StreamingQueryException

from tests.feeds import random_feed, version, write_feed
from tests.support import assert_matches_sql_definition, row_traffic
from tillhouse.model import REVIEWS
from tillhouse.sources import ChangeFeed
from tillhouse.streaming import lines, orders, products, reviews
from tillhouse.streaming.batch import MicroBatch
from tillhouse.warehouse.pointer import VersionPointer

JOBS = [
    pytest.param(job_class, definition, id=job_class.name)
    for job_class, definition in [
        (reviews.LatestReviews, reviews.reviews_stream_latest),
        (reviews.WeeklyRatings, reviews.reviews_stream_weekly_ratings),
        (products.ProductHistory, products.stream_product_history),
        (lines.CurrentLines, lines.stream_order_items_upsert),
        (lines.LineMatches, lines.stream_order_line_match),
        (orders.StoreDailyRevenue, orders.stream_store_daily_revenue),
        (orders.StalledOrders, orders.stream_stalled_orders),
    ]
]
INTERNAL_COLUMNS = {
    reviews.WeeklyRatings: ["rating_sum"],
    products.ProductHistory: ["updated_at", "visible_at"],
}


def run_with_injected_failures(create_job, monkeypatch):
    """Run a job, injecting a failure after each table's first commit and restarting until it succeeds."""
    committed_folders = set()
    original_move = VersionPointer.move
    lock = Lock()
    state = {}

    def move_then_fail(pointer, value):
        with lock:
            if not state["stopped"]:
                original_move(pointer, value)
                state["stopped"] = pointer.folder not in committed_folders
                committed_folders.add(pointer.folder)
            if state["stopped"]:
                raise ConnectionError("stopped on purpose")

    with monkeypatch.context() as patch:
        patch.setattr(VersionPointer, "move", move_then_fail)
        while True:
            state["stopped"] = False
            try:
                return create_job().catch_up()
            except StreamingQueryException as error:
                assert "stopped on purpose" in str(error)


@pytest.mark.parametrize(("kind", "definition"), JOBS)
def test_matches_sql_with_out_of_order_batches_and_restarts(
    spark, tmp_path, warehouse, monkeypatch, kind, definition
):
    rows_by_table = random_feed(seed=5)
    folder = tmp_path / "feed"

    def create_job():
        return kind(ChangeFeed(spark, str(folder)), warehouse)

    streamed_tables = [table.name for table in kind.tables]
    write_feed(
        folder,
        {
            name: rows_by_table[name]
            for name in rows_by_table
            if name not in streamed_tables
        },
    )
    for batch_index in range(3):
        write_feed(
            folder,
            {name: rows_by_table[name][batch_index::3] for name in streamed_tables},
        )
        result_df = (
            run_with_injected_failures(create_job, monkeypatch)
            if batch_index == 1
            else create_job().catch_up()
        )
        assert_matches_sql_definition(
            result_df.drop(*INTERNAL_COLUMNS.get(kind, [])), definition, folder
        )


def test_stalled_order_alert_fires_as_event_time_advances_and_clears_on_late_event(
    spark, tmp_path, warehouse
):
    placed_at = datetime(2026, 1, 30, 12)

    def get_alerts_after_event(order_id, status, **delay):
        write_feed(
            tmp_path,
            {
                "orders": [
                    version(
                        placed_at + timedelta(**delay),
                        order_id=order_id,
                        order_status=status,
                    )
                ]
            },
        )
        job = orders.StalledOrders(ChangeFeed(spark, str(tmp_path)), warehouse)
        return [alert.order_id for alert in job.catch_up().collect()]

    assert get_alerts_after_event(1, "Placed") == []
    assert get_alerts_after_event(2, "Fulfilled", hours=48) == []
    assert get_alerts_after_event(3, "Fulfilled", hours=48, microseconds=1) == [1]
    assert get_alerts_after_event(1, "Voided", hours=50) == [1]
    assert get_alerts_after_event(1, "fulfilled ", hours=48) == []


@pytest.mark.parametrize("kind", [reviews.LatestReviews, reviews.WeeklyRatings])
def test_old_or_null_id_does_not_trigger_full_state_scan(
    spark, tmp_path, warehouse, kind
):
    def process_batch(batch_id, ids):
        review_values = {
            "rating": 3,
            "review_date": date(2026, 1, 5),
            "landed_at": datetime(2026, 1, 6 + batch_id),
        }
        tables = {"reviews": [review_values | {"review_id": id_} for id_ in ids]}
        feed = ChangeFeed(spark, write_feed(tmp_path / str(batch_id), tables))
        with row_traffic(spark) as metrics, MicroBatch(batch_id) as batch:
            kind(feed, warehouse).update(batch, feed.versions(REVIEWS))
        return metrics

    for batch_id in range(6):
        process_batch(batch_id, range(1000 * batch_id, 1000 * batch_id + 1000))
    metrics = process_batch(6, [None, 7, *range(6000, 6010)])
    assert metrics["read"] < 2500 and metrics["written"] < 50
