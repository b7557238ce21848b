from datetime import datetime, timedelta

import pytest
from tillhouse.operators.differences import count_differing_rows
from tillhouse.plans.freshness import Freshness, check_bronze_freshness
from tillhouse.session import create_small_dataframe
from tillhouse.warehouse import Layer, Layout

NOW = datetime(2026, 3, 1, 3)


def column(spark, *values):
    return create_small_dataframe(spark, [(value,) for value in values], "id int")


@pytest.mark.parametrize(
    ("age", "status"),
    [
        (timedelta(hours=-1), "pass"),
        (timedelta(hours=24), "pass"),
        (timedelta(hours=24, microseconds=1), "warn"),
        (timedelta(hours=48), "warn"),
        (timedelta(hours=48, microseconds=1), "error"),
    ],
)
def test_freshness_status_escalates_only_above_threshold(age, status):
    assert Freshness().status(NOW - age, NOW) == status


def test_freshness_uses_per_table_timestamp_column_and_thresholds(spark, warehouse):
    df = create_small_dataframe(
        spark,
        [(NOW - timedelta(days=5), NOW)],
        "updated_at timestamp_ntz, synced_at timestamp_ntz",
    )
    policies = {
        "stale": Freshness(),
        "synced": Freshness("synced_at"),
        "slow": Freshness(error_after=timedelta(7)),
    }
    for name in policies:
        warehouse.table(Layer.BRONZE, name, Layout("updated_at")).overwrite(df)
    statuses = check_bronze_freshness(
        warehouse, policies | {"absent": Freshness()}, NOW
    )
    assert statuses == {
        "stale": "error",
        "synced": "pass",
        "slow": "warn",
        "absent": "error",
    }


def test_count_differing_rows_counts_duplicates_and_is_null_safe(spark):
    assert (
        count_differing_rows(column(spark, 1, 1, None, 2), column(spark, 1, None, 3))
        == 3
    )
    assert count_differing_rows(column(spark), column(spark)) == 0
