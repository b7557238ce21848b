"""Query plan and I/O tests for behaviour that only matters at scale."""

import re
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from tests.feeds import DEFAULT_TIMESTAMP, version, write_feed
from tests.support import to_multiset, row_traffic, settings
from tillhouse.analytics.sales import Sales
from tillhouse.catalog import discover_jobs
from tillhouse.defaults import LATEST_RUN
from tillhouse.model import ORDER_ITEMS, ORDERS
from tillhouse.plans.dimensions import (
    DIM_CUSTOMERS,
    DIM_ORDERS,
    snapshot_dimensions,
    build_dimension_sources,
)
from tillhouse.plans.fact import merge_wide_table, read_incremental_lines
from tillhouse.plans.ingest import ingest
from tillhouse.plans.quarantine import validate_staging
from tillhouse.plans.staging import (
    STAGING_MODELS,
    build_cleaned_tables,
    stage,
    read_staged_tables,
)
from tillhouse.plans.wide import build_wide_table, wide_rows
from tillhouse.scratch import materialize, create_scratch_folder
from tillhouse.sources import ChangeFeed, StoredSource
from tillhouse.warehouse import Layer

JOBS = discover_jobs()
HOT_KEYS = ["customer_id", "order_id", "product_id"]

# Simulate large tables: disable broadcast joins and lower the skew thresholds to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
}


@pytest.fixture(scope="module")
def hot_feed(tmp_path_factory) -> str:
    """Write a skewed feed: one customer has half the orders; one order and one product each have half the lines."""
    ids = range(8000)
    item_values = {"quantity": 1, "unit_price": Decimal(2)}
    lines = [
        version(
            order_item_id=i,
            order_id=i // 2 * (i % 2),
            product_id=i // 2 * (i % 4 < 2),
            **item_values,
        )
        for i in range(2 * len(ids))
    ]
    tables = {
        "customers": [version(customer_id=i) for i in ids],
        "products": [version(product_id=i, **item_values) for i in ids],
        "orders": [
            version(
                order_id=i,
                customer_id=i * (i % 2),
                order_date=DEFAULT_TIMESTAMP + timedelta(i),
            )
            for i in ids
        ],
        "order_items": lines,
    }
    return write_feed(tmp_path_factory.mktemp("hot-feed"), tables)


@pytest.fixture
def final_plan(capsys):
    def run_and_explain(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out

    return run_and_explain


@pytest.fixture
def all_plans(capsys, monkeypatch):
    """Return a function that captures the query plans of a DataFrame and of all preceding Parquet writes."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    def capture_plans(df) -> str:
        df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return capture_plans


def extract_skew_joins(plan: str) -> str:
    return "\n".join(line for line in plan.splitlines() if "Join(skew=true)" in line)


@pytest.mark.parametrize(
    ("build", "hot_keys"),
    [
        (wide_rows, HOT_KEYS),
        (
            lambda feed: DIM_ORDERS.members(
                build_dimension_sources(feed, [DIM_ORDERS])["obt"], DEFAULT_TIMESTAMP
            ),
            ["customer_id"],
        ),
        (
            lambda feed: JOBS["wide_spec_full_outer"](feed.spark, feed.folder),
            ["customer_id"],
        ),
        (lambda feed: JOBS["fact_as_of_dimensions"](feed.spark, feed.folder), HOT_KEYS),
    ],
    ids=["wide table", "order headers", "full outer join", "as-of joins"],
)
def test_hot_keys_are_split_across_tasks(spark, hot_feed, final_plan, build, hot_keys):
    with settings(spark, LARGE_SCALE_CONF):
        skew_joins = extract_skew_joins(final_plan(build(ChangeFeed(spark, hot_feed))))
    assert [key for key in hot_keys if f"[{key}#" in skew_joins] == hot_keys


def test_versions_are_partially_deduplicated_before_shuffle(
    spark, hot_feed, final_plan
):
    plan = final_plan(ChangeFeed(spark, hot_feed).rows(ORDER_ITEMS).select("quantity"))
    assert "row_number(), 1, Partial" in plan
    assert (
        "ReadSchema: struct<order_item_id:bigint,quantity:int,visible_at:timestamp_ntz>"
        in plan
    )


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if ".analytics." in job.__module__]
)
def test_reports_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, odd_feed, all_plans, name
):
    plan = all_plans(JOBS[name](spark, odd_feed))
    assert [
        node
        for node in ("Cartesian", "NestedLoop", "SinglePartition", "Python", "Pandas")
        if node in plan
    ] == []


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if ".audits." in job.__module__]
)
def test_audits_shuffle_only_partial_aggregates_to_single_partition(
    spark, odd_feed, all_plans, name
):
    plan = all_plans(JOBS[name](spark, odd_feed))
    assert not re.search(
        r"Cartesian|NestedLoop|Python|Pandas|SinglePartition.*\n(?!.*partial_)", plan
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda feed: JOBS["staging_checks"](feed.spark, feed.folder),
        lambda feed: JOBS["wide_spec_full_outer"](feed.spark, feed.folder),
        lambda feed: build_dimension_sources(feed, [DIM_CUSTOMERS, DIM_ORDERS])["obt"],
    ],
    ids=["staging checks", "full outer join", "dimension origins"],
)
def test_source_tables_are_scanned_once(spark, hot_feed, all_plans, build):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        scans = Counter(
            re.findall(
                r"src_\w+\.parquet", all_plans(build(ChangeFeed(spark, hot_feed)))
            )
        )
    assert set(scans.values()) == {1}


def test_orders_and_totals_are_each_shuffled_once(spark, hot_feed, all_plans):
    with settings(spark, LARGE_SCALE_CONF):
        plan = all_plans(Sales(ChangeFeed(spark, hot_feed)).orders())
    assert plan.count("Exchange hashpartitioning(order_id") == 2


def test_incremental_extract_scans_feed_once(spark, hot_feed):
    with row_traffic(spark) as metrics:
        assert (
            ChangeFeed(spark, hot_feed).rows(ORDERS, after=DEFAULT_TIMESTAMP).collect()
            == []
        )
    assert metrics["read"] == 8000


def test_fact_merge_reads_only_latest_parquet_pages_of_wide_table(
    spark, tmp_path, warehouse
):
    item_values = {"quantity": 1, "unit_price": Decimal(2)}
    rows = [
        version(
            order_id=i,
            order_item_id=i,
            order_date=DEFAULT_TIMESTAMP + timedelta(i),
            **item_values,
        )
        for i in range(365)
    ]
    feed = ChangeFeed(
        spark, write_feed(tmp_path, {"orders": rows, "order_items": rows})
    )
    with settings(
        spark,
        {"parquet.page.row.count.limit": "10", "parquet.page.size.row.check.min": "1"},
    ):
        build_wide_table(warehouse, build_cleaned_tables(feed))
    merge_wide_table(warehouse, DEFAULT_TIMESTAMP)
    with row_traffic(spark) as read_metrics:
        assert len(read_incremental_lines(warehouse).collect()) == 1
    with row_traffic(spark) as merge_metrics:
        merge_wide_table(warehouse, DEFAULT_TIMESTAMP)
    assert (
        read_metrics["read"] <= 10
        and merge_metrics["read"] < 60
        and merge_metrics["written"] == 2
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_quarantine_does_not_shuffle_or_copy_valid_lines(spark, tmp_path, warehouse):
    item_values = {"quantity": 1, "unit_price": Decimal(2)}
    foreign_keys = [(9, 1), (None, 9), (1, 9), (1, None), *[(1, 1)] * 2000]
    tables = {
        # Synthetic email address.
        "customers": [version(customer_id=1, email="a@shop.invalid")],
        "products": [version(product_id=1, **item_values)],
        "orders": [version(order_id=1, customer_id=1)],
        "order_items": [
            version(
                order_item_id=i, order_id=order_id, product_id=product_id, **item_values
            )
            for i, (order_id, product_id) in enumerate(foreign_keys)
        ],
    }
    stage(ChangeFeed(spark, write_feed(tmp_path, tables)), warehouse, DEFAULT_TIMESTAMP)

    def run_and_check_quarantine() -> Counter:
        with row_traffic(spark) as metrics:
            valid_ids = to_multiset(
                validate_staging(warehouse)["order_items"].select("order_item_id")
            )
        quarantined_df = (
            warehouse.table(Layer.QUARANTINE, "order_items")
            .read()
            .select("order_item_id", "reason")
        )
        assert valid_ids == to_multiset((i,) for i in range(4, len(foreign_keys)))
        assert to_multiset(quarantined_df) == to_multiset(
            enumerate(["no_order", "no_order", "no_product", "no_product"])
        )
        return metrics

    metrics = run_and_check_quarantine()
    assert metrics["shuffled"] + metrics["written"] < 100
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        run_and_check_quarantine()


def test_revenue_cube_rebalances_by_order_id_before_expand(spark, hot_feed, all_plans):
    with settings(spark, LARGE_SCALE_CONF):
        plan = all_plans(JOBS["revenue_cube"](spark, hot_feed))
    input_exchange = re.search(r"Exchange .*", plan[plan.rindex("Expand") :])[0]
    assert (
        "hashpartitioning(order_id" in input_exchange and "REBALANCE" in input_exchange
    )


def test_drift_audit_computes_last_run_once_and_prunes_columns(
    spark, odd_feed, all_plans
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        audit_df = JOBS["fact_drift_audit"](spark, odd_feed, [LATEST_RUN])
        assert all_plans(audit_df).count("src_order_items.parquet") == 1
        assert "customer_id" not in all_plans(audit_df)


def test_lines_are_shuffled_without_order_level_scd_ids(spark, odd_feed, all_plans):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = all_plans(JOBS["fact_dimension_keys"](spark, odd_feed, [LATEST_RUN]))
    shuffle_inputs = re.findall(r"Exchange .*\n(.*order_item_id.*)", plan)
    assert shuffle_inputs and not any(
        "customer_scd_id" in columns for columns in shuffle_inputs
    )


def test_line_amount_is_computed_after_orders_join(spark, hot_feed, all_plans):
    with settings(spark, LARGE_SCALE_CONF):
        post_join, pre_join = all_plans(
            Sales(ChangeFeed(spark, hot_feed)).lines()
        ).split("Join", 1)
    assert "line_amount" in post_join and "line_amount" not in pre_join


def test_ingest_colocates_adjacent_ids_with_one_shuffle(spark, hot_feed, warehouse):
    with settings(spark, LARGE_SCALE_CONF), row_traffic(spark) as metrics:
        assert (
            ingest(ChangeFeed(spark, hot_feed), warehouse, [ORDER_ITEMS]).upserted
            == 16_000
        )
    lines_df = warehouse.copy_of(Layer.BRONZE, ORDER_ITEMS).read()
    assert (
        len(
            to_multiset(
                lines_df.selectExpr("order_item_id DIV 64", "input_file_name()")
            )
        )
        == 16_000 // 64
    )
    assert metrics["shuffled"] < 16_100


def test_ingest_partially_deduplicates_hot_key_before_shuffle(
    spark, tmp_path, warehouse
):
    timestamp_expr = f"TIMESTAMP_NTZ '{DEFAULT_TIMESTAMP}' + id * INTERVAL 1 SECOND"
    versions_df = spark.range(150_000).selectExpr(
        "7L AS order_id", "id AS store_id", f"{timestamp_expr} AS visible_at"
    )
    versions_df.selectExpr("*", "visible_at AS updated_at").write.parquet(
        f"{tmp_path}/src_orders.parquet"
    )
    with settings(spark, LARGE_SCALE_CONF), row_traffic(spark) as metrics:
        ingest(ChangeFeed(spark, str(tmp_path)), warehouse, [ORDERS])
    assert to_multiset(
        warehouse.copy_of(Layer.BRONZE, ORDERS).read().select("order_id", "store_id")
    ) == to_multiset([(7, 149_999)])
    assert metrics["shuffled"] < 1000


def test_staging_merges_bronze_rows_without_shuffling_them(spark, hot_feed, warehouse):
    ingest(ChangeFeed(spark, hot_feed), warehouse, [ORDERS])
    bronze = StoredSource(warehouse, Layer.BRONZE)
    models = [STAGING_MODELS["orders"]]
    stage(bronze, warehouse, DEFAULT_TIMESTAMP, models)
    with row_traffic(spark) as metrics:
        [result] = stage(bronze, warehouse, LATEST_RUN, models, lookback=timedelta(1))
    assert result.merged == result.table.read().count() == 8000
    assert metrics["shuffled"] < 1000


def test_wide_table_computes_line_amount_after_joining_staged_lines(
    spark, hot_feed, warehouse, all_plans
):
    stage(ChangeFeed(spark, hot_feed), warehouse, DEFAULT_TIMESTAMP)
    all_plans(spark.range(1))
    with settings(spark, LARGE_SCALE_CONF):
        wide_df = build_wide_table(warehouse, read_staged_tables(warehouse)).read()
    assert "line_amount" not in all_plans(spark.range(1)).split("Join", 1)[1]
    assert to_multiset(wide_df.select("line_amount")) == {(Decimal(2),): 16_000}


def test_order_history_validates_lines_before_shuffle(spark, hot_feed, all_plans):
    with settings(spark, LARGE_SCALE_CONF):
        plan = all_plans(
            build_dimension_sources(ChangeFeed(spark, hot_feed), [DIM_ORDERS])["obt"]
        )
    post_shuffle, pre_shuffle = re.split(r"Exchange .*order_item_id.*", plan)
    assert "unit_price" in pre_shuffle and "unit_price" not in post_shuffle


def test_snapshot_shuffles_orders_only_for_deduplication_lookups_and_history(
    spark, tmp_path, warehouse
):
    foreign_keys = {"customer_id": 1, "store_id": 1, "employee_id": 1}
    item_values = {"quantity": 1, "unit_price": Decimal(2)}
    rows = [
        version(order_id=i, order_item_id=i, **foreign_keys, **item_values)
        for i in range(1000)
    ]
    tables = dict.fromkeys(
        ["customers", "stores", "employees"], [version(**foreign_keys)]
    )
    feed = ChangeFeed(
        spark, write_feed(tmp_path, tables | {"orders": rows, "order_items": rows})
    )

    def run_snapshot(run_at):
        return snapshot_dimensions(
            warehouse, build_dimension_sources(feed, [DIM_ORDERS]), run_at, [DIM_ORDERS]
        )[0]

    run_snapshot(DEFAULT_TIMESTAMP)
    with settings(spark, LARGE_SCALE_CONF), row_traffic(spark) as metrics:
        second_snapshot = run_snapshot(LATEST_RUN)
    assert (second_snapshot.opened, second_snapshot.closed) == (1000, 1000)
    order_rows = 5 * 1000
    line_rows = 1000
    order_id_rows = 2 * 1000
    open_version_rows = 1000
    assert (
        metrics["shuffled"]
        < order_rows + line_rows + order_id_rows + open_version_rows + 100
    )
