"""Test the refresh pipeline against a dictionary-based reference implementation."""

import json
from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.feeds import random_feed, seen, version, write_feed
from tests.support import to_multiset, collect_tables
from tillhouse.analytics.gold import sales_report
from tillhouse.catalog import discover_jobs
from tillhouse.defaults import FIRST_RUN, LATEST_RUN, PREVIOUS_RUN, RUN_TIMES
from tillhouse.jobs.refresh import (
    daily_refresh,
    daily_refresh_quarantine,
    daily_refresh_restart,
    gold_sales_report,
    refresh_declared_gates,
)
from tillhouse.model import OPERATIONAL_TABLES, PRODUCTS
from tillhouse.plans.fact import (
    LINE_COLUMNS,
    fact_table,
    reload_fact_range,
    reconcile_fact,
)
from tillhouse.plans.gates import Gates
from tillhouse.plans.ingest import ingest
from tillhouse.plans.refresh import RefreshFailedError, RefreshOptions, refresh
from tillhouse.plans.staging import STAGING_MODELS, stage
from tillhouse.plans.wide import wide_rows
from tillhouse.session import map_concurrently
from tillhouse.sources import ChangeFeed
from tillhouse.warehouse import Layer, Warehouse
from tillhouse.warehouse.pointer import VersionPointer
from tillhouse.warehouse.sandbox import Sandbox

TABLE_NAMES = [table.name for table in OPERATIONAL_TABLES]
STEPS = (
    "cdc_ingest source_freshness staging_refresh staging_checks wide_table_build wide_table_checks"
    " dimension_snapshots fact_orders_merge fact_checks"
).split()


class ReferenceWarehouse:
    def __init__(self, feed, quarantine=False):
        self.feed = feed
        self.quarantine = quarantine
        self.wide = {}
        self.fact = None
        self.held = set()
        self.bronze, self.staging = (
            {name: {} for name in TABLE_NAMES} for _ in range(2)
        )
        self.stamps = {name: {} for name in TABLE_NAMES[:5]}

    def run(self, run_at):
        steps, failed = self.steps(run_at), False
        for step in [*STEPS[:3], *["quarantine"] * self.quarantine, *STEPS[3:]]:
            row_count, failures = (None, None) if failed else next(steps)
            yield run_at, step, (
                "skipped" if failed else "failed" if failures else "ok"
            ), row_count, failures
            failed = failed or bool(failures)

    def steps(self, run_at):
        for name, table in self.bronze.items():
            self.upsert(table, seen(self.feed, name, run_at))
        yield sum(map(len, self.bronze.values())), None
        yield None, sum(
            run_at - self.newest(table) > timedelta(hours=48)
            for table in self.bronze.values()
        )

        for name, table in self.staging.items():
            self.upsert(
                table,
                {id_: row for id_, row in self.bronze[name].items() if self.valid(row)},
            )
        yield sum(map(len, self.staging.values())), None
        accepted = self.screened() if self.quarantine else self.staging
        customers, stores, products, employees, orders, lines = accepted.values()
        previously_quarantined, self.held = (
            self.held,
            self.staging["order_items"].keys() - lines.keys(),
        )
        if self.quarantine:
            yield sum(
                len(self.staging[name]) - len(accepted[name]) for name in TABLE_NAMES
            ), None
        foreign_keys = [
            (employees, "store_id", stores),
            (orders, "customer_id", customers),
            (lines, "order_id", orders),
        ]
        orphan_count = sum(
            row[key] not in (None, *parent)
            for child, key, parent in foreign_keys
            for row in child.values()
        )
        yield None, orphan_count + sum(
            row["email"] is None for row in customers.values()
        )

        self.wide = {
            id_: orders[row["order_id"]] | row
            for id_, row in lines.items()
            if row["order_id"] in orders
        }
        wide = self.wide.values()
        for row in wide:
            row["store_id"] = row["store_id"] if row["store_id"] in stores else None
        yield len(wide), None
        yield None, sum(
            (row["customer_id"] not in customers) + (row["product_id"] not in products)
            for row in wide
        )

        for name, history in self.stamps.items():
            source_rows = accepted[name]
            if name in ("customers", "orders"):
                source_rows = {
                    row[f"{name[:-1]}_id"]: row | {"updated_at": run_at} for row in wide
                }
            for id_, row in source_rows.items():
                if row["updated_at"] > max(
                    history.setdefault(id_, {}), default=datetime.min
                ):
                    history[id_][row["updated_at"]] = row
        yield sum(
            len(versions)
            for history in self.stamps.values()
            for versions in history.values()
        ), None

        if self.fact is None:
            self.fact = dict(self.wide)
        watermark = self.newest(self.fact, "order_date")
        self.fact |= {
            id_: row
            for id_, row in self.wide.items()
            if row["order_date"] and row["order_date"] >= watermark
        }
        customer_ids = {row["customer_id"] for row in wide}
        if self.quarantine:
            self.fact = {
                id_: row for id_, row in self.fact.items() if id_ not in self.held
            }
            reload_ids = previously_quarantined | {
                id_
                for id_, row in self.fact.items()
                if row["customer_id"] not in customer_ids
            }
            self.fact |= {id_: self.wide[id_] for id_ in reload_ids & self.wide.keys()}
        yield len(self.fact), None
        yield None, sum(
            row["customer_id"] not in customer_ids for row in self.fact.values()
        )

    def screened(self):
        accepted = {}
        rules = {
            "customers": lambda row: row["email"] is not None,
            "employees": lambda row: row["store_id"] is None
            or row["store_id"] in accepted["stores"],
            "orders": lambda row: row["customer_id"] in accepted["customers"],
            "order_items": lambda r: r["order_id"] in accepted["orders"]
            and r["product_id"] in accepted["products"],
        }
        for name, table in self.staging.items():
            accepted[name] = {
                id_: row for id_, row in table.items() if rules.get(name, bool)(row)
            }
        return accepted

    def sales_report(self):
        def lookup_as_of_sale(line, dimension, attribute):
            versions = self.stamps[dimension].get(line[f"{dimension[:-1]}_id"])
            if not versions:
                return None, False
            prior_timestamps = [
                ts for ts in versions if line["order_date"] and ts <= line["order_date"]
            ]
            return (
                versions[max(prior_timestamps, default=min(versions))][attribute],
                not prior_timestamps,
            )

        groups = defaultdict(list)
        for line in self.fact.values():
            attributes, fallback_flags = zip(
                lookup_as_of_sale(line, "stores", "region"),
                lookup_as_of_sale(line, "products", "category"),
            )
            month = line["order_date"] and line["order_date"].date().replace(day=1)
            *_, order = self.stamps["orders"][line["order_id"]].values()
            amount = line["quantity"] * line["unit_price"]
            measures = (
                line["quantity"],
                amount,
                amount * (order["order_status"] == "Refunded"),
            )
            groups[month, *attributes].append(
                (any(fallback_flags), line["order_id"], line["customer_id"], *measures)
            )
        for group, lines in groups.items():
            fallback_flags, orders, customers, *measures = zip(*lines)
            yield *group, len(lines), sum(fallback_flags), len({*orders}), len(
                {*customers}
            ), *map(sum, measures)

    def upsert(self, table, rows):
        watermark = self.newest(table)
        table.update(
            {id_: row for id_, row in rows.items() if row["updated_at"] > watermark}
        )

    @staticmethod
    def valid(row):
        return all(
            (row[column] or 0) > 0
            for column in ("quantity", "unit_price")
            if column in row
        )

    @staticmethod
    def newest(table, column="updated_at"):
        return max(
            (row[column] for row in table.values() if row[column]), default=datetime.min
        )

    def inventory(self):
        def sum_amount(table):
            return sum(row["quantity"] * row["unit_price"] for row in table.values())

        for name in TABLE_NAMES:
            bronze = self.bronze[name]
            staged = self.staging[name]
            yield "bronze", name, len(bronze), len(bronze), None, None
            yield "staging", name, len(staged), len(staged), None, (
                sum_amount(staged) if name == "order_items" else None
            )
        for layer, name, table in [
            ("wide", "obt", self.wide),
            ("gold", "fact_orders", self.fact),
        ]:
            yield layer, name, len(table), len(table), None, sum_amount(table)
        for name, history in self.stamps.items():
            yield "gold", f"dim_{name}", sum(map(len, history.values())), len(
                history
            ), len(history), None


@pytest.fixture(scope="module")
def rows():
    """Return source rows that pass the quality gates on the first two runs and fail on the third."""
    feed = random_feed(seed=4, faults_from=PREVIOUS_RUN + timedelta(days=1))
    feed["products"] = [row | {"unit_price": Decimal(3)} for row in feed["products"]]
    return feed


@pytest.fixture(scope="module")
def feed(spark, rows, tmp_path_factory) -> ChangeFeed:
    return ChangeFeed(spark, write_feed(tmp_path_factory.mktemp("feed"), rows))


@pytest.fixture(scope="module")
def after_first_run(spark, feed, tmp_path_factory):
    """Return a factory that creates a fresh copy of the warehouse as it was after the first run."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    refresh(feed.at(FIRST_RUN), warehouse, FIRST_RUN).raise_if_failed()
    return lambda: Sandbox(spark, str(tmp_path_factory.mktemp("copy"))).fork(warehouse)


def test_daily_refresh_matches_reference_over_three_runs(spark, rows, feed):
    reference = ReferenceWarehouse(rows)
    expected = [step for run_at in RUN_TIMES for step in reference.run(run_at)]
    assert [step[:2] for step in expected if step[2] == "failed"] == [
        (LATEST_RUN, "staging_checks")
    ]
    assert to_multiset(daily_refresh(spark, feed.folder)) == to_multiset(expected)


def test_restarted_refresh_matches_uninterrupted_runs(spark, rows, feed):
    reference = ReferenceWarehouse(rows)
    assert all(
        step[2] == "ok" for run_at in RUN_TIMES[:2] for step in reference.run(run_at)
    )
    assert to_multiset(daily_refresh_restart(spark, feed.folder)) == to_multiset(
        reference.inventory()
    )


def test_retry_after_failed_commit_in_each_layer_does_not_lose_or_duplicate_rows(
    feed, after_first_run, monkeypatch
):
    baseline = after_first_run()
    interrupted = after_first_run()
    refresh(feed.at(PREVIOUS_RUN), baseline, PREVIOUS_RUN)

    failure_paths = [
        "bronze/orders/",
        "staging/order_items/",
        "wide/",
        "gold/dim_orders/",
        "gold/fact",
    ]
    original_move = VersionPointer.move

    def move_or_fail(pointer, value):
        if failure_paths and failure_paths[0] in pointer.folder:
            raise ConnectionError(failure_paths.pop(0))
        original_move(pointer, value)

    monkeypatch.setattr(VersionPointer, "move", move_or_fail)
    while failure_paths:
        with pytest.raises(ConnectionError):
            refresh(feed.at(PREVIOUS_RUN), interrupted, PREVIOUS_RUN)
    refresh(feed.at(PREVIOUS_RUN), interrupted, PREVIOUS_RUN).raise_if_failed()
    assert collect_tables(interrupted) == collect_tables(baseline)


def test_failed_gate_leaves_its_layer_written_and_downstream_layers_unchanged(
    feed, after_first_run
):
    warehouse = after_first_run()
    before = collect_tables(warehouse)
    report = refresh(feed.at(LATEST_RUN), warehouse, LATEST_RUN)
    assert report.failed_step == "staging_checks"
    with pytest.raises(RefreshFailedError, match="orders.customer_id relationships"):
        report.raise_if_failed()
    changed_layers = {
        layer
        for (layer, name), stored in collect_tables(warehouse).items()
        if stored != before[layer, name]
    }
    assert changed_layers == {"bronze", "staging"}


def test_freshness_error_fails_run_but_warning_does_not(feed, after_first_run):
    warehouse = after_first_run()
    assert (
        refresh(
            feed.at(FIRST_RUN), warehouse, FIRST_RUN + timedelta(hours=49)
        ).failed_step
        == "source_freshness"
    )
    report = refresh(feed.at(FIRST_RUN), warehouse, FIRST_RUN + timedelta(hours=30))
    assert (
        report.failed_step is None
        and "stores: warn" in report.steps["source_freshness"].findings
    )


def test_refresh_with_quarantine_passes_all_gates_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    reference = ReferenceWarehouse(
        {
            name: pq.read_table(data_dir / f"src_{name}.parquet").to_pylist()
            for name in TABLE_NAMES
        },
        True,
    )
    results = daily_refresh_quarantine(spark, str(data_dir)).collect()
    assert {row.status for row in results} == {"ok"}
    assert to_multiset(row[:5] for row in results) == to_multiset(
        step for run_at in RUN_TIMES for step in reference.run(run_at)
    )
    staged, quarantined, wide, fact = (
        row.amount
        for row in results
        if row.run_at == LATEST_RUN and row.amount is not None
    )
    assert quarantined > 0 and staged == quarantined + wide
    assert fact == sum(
        row["quantity"] * row["unit_price"] for row in reference.fact.values()
    )


def test_sales_report_matches_reference_after_three_runs_on_dirty_data(spark, odd_feed):
    reference = ReferenceWarehouse(random_feed(seed=1), quarantine=True)
    assert all(
        step[2] == "ok" for run_at in RUN_TIMES for step in reference.run(run_at)
    )
    assert to_multiset(gold_sales_report(spark, odd_feed)) == to_multiset(
        reference.sales_report()
    )


def test_historical_lines_are_quarantined_and_released_despite_interrupted_run(
    spark, tmp_path, warehouse, monkeypatch
):
    def make_valid_row(timestamp, id_):
        ids = dict.fromkeys([table.key for table in OPERATIONAL_TABLES], id_)
        return version(
            timestamp,
            **ids,
            email="",
            order_date=timestamp,
            quantity=1,
            unit_price=Decimal(1),
        )

    rows = {
        name: [make_valid_row(run_at, 1) for run_at in RUN_TIMES]
        + [make_valid_row(datetime(2025, 6, 1), 2)]
        for name in TABLE_NAMES
    }
    rows["customers"] += [
        make_valid_row(PREVIOUS_RUN, 2) | {"email": None},
        make_valid_row(LATEST_RUN, 2),
    ]
    rows["employees"].append(make_valid_row(PREVIOUS_RUN, 3))
    feed = ChangeFeed(spark, write_feed(tmp_path, rows))

    def refresh_and_get_line_ids(run_at):
        refresh(
            feed.at(run_at), warehouse, run_at, RefreshOptions(quarantine=True)
        ).raise_if_failed()
        return sorted(
            row.order_item_id for row in fact_table(warehouse).read().collect()
        )

    assert (
        refresh_and_get_line_ids(FIRST_RUN),
        refresh_and_get_line_ids(PREVIOUS_RUN),
    ) == ([1, 2], [1])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("tillhouse.plans.refresh.count_failures", None)
        refresh_and_get_line_ids(LATEST_RUN)
    assert refresh_and_get_line_ids(LATEST_RUN) == [1, 2]
    assert (
        warehouse.table(Layer.GOLD, "dim_employees")
        .read()
        .filter("employee_id = 3")
        .isEmpty()
    )


def test_warehouse_reports_exclude_data_blocked_by_failed_gate(
    spark, rows, feed, after_first_run
):
    warehouse = after_first_run()
    reference = ReferenceWarehouse(rows)
    jobs = discover_jobs()
    assert all(step[2] == "ok" for step in reference.run(FIRST_RUN))
    assert (
        refresh(feed.at(LATEST_RUN), warehouse, LATEST_RUN).failed_step
        == "staging_checks"
    )
    assert to_multiset(sales_report(warehouse)) == to_multiset(reference.sales_report())

    def sum_amount(job_name):
        return sum(
            row.amount for row in jobs[job_name](spark, warehouse.location).collect()
        )

    full_revenue_jobs = "revenue_by_store_category product_reviews_and_sales fact_as_of_dimensions revenue_by_tier_then_and_now"
    *amounts, amount_with_list_price = map_concurrently(
        spark, sum_amount, [*full_revenue_jobs.split(), "markdown_by_category"]
    )
    assert set(amounts) == {
        sum(row["quantity"] * row["unit_price"] for row in reference.fact.values())
    }
    assert 0 < amount_with_list_price < amounts[0]
    review_freshness_df = jobs["source_freshness"](spark, warehouse.location).filter(
        "table_name = 'reviews'"
    )
    assert to_multiset(review_freshness_df.select("newest", "status")) == {
        (None, "error"): 4
    }
    assert sales_report(Warehouse(spark, feed.folder)).isEmpty()


def test_declared_gates_fail_run_on_error_but_not_on_warning(spark, rows, feed):
    results = refresh_declared_gates(spark, feed.folder).collect()
    assert len({row[:5] for row in results}) == len(results) == 3 * 37
    assert {row.status for row in results if row.run_at < LATEST_RUN} == {
        "pass",
        "warn",
    }
    assert [row[:5] for row in results if row.status == "error"] == [
        (LATEST_RUN, "staging", "orders", "store_id", "relationships")
    ]
    reference = ReferenceWarehouse(rows)
    assert [
        step[1]
        for run_at in RUN_TIMES
        for step in reference.run(run_at)
        if step[2] == "failed"
    ] == ["staging_checks"]
    skipped = to_multiset(
        (row.table_name, row.failures, row.stored_rows)
        for row in results
        if row.status == "skipped"
    )
    assert skipped == {
        ("obt", None, len(reference.wide)): 5,
        ("fact_orders", None, len(reference.fact)): 6,
    }


@pytest.mark.parametrize(
    ("gates", "complaint"),
    [
        (
            {"staging": {"stores": [{"check": "pretty", "column": "city"}]}},
            "unknown kind of check 'pretty'",
        ),
        (
            {
                "wide": {
                    "obt": [{"check": "unique", "column": "city", "severity": "meh"}]
                }
            },
            "warn or error",
        ),
        ({"silver": {}}, "no gate follows silver"),
    ],
)
def test_gate_config_rejects_unknown_check_severity_or_layer(
    tmp_path, gates, complaint
):
    (tmp_path / "gates.json").write_text(json.dumps(gates))
    with pytest.raises(ValueError, match=complaint):
        Gates.read(tmp_path / "gates.json")


def test_full_refresh_with_quarantine_loads_all_valid_lines(feed, after_first_run):
    warehouse = after_first_run()
    options = RefreshOptions(
        quarantine=True, full_refresh=True, lookback=timedelta(days=3)
    )
    refresh(feed.at(LATEST_RUN), warehouse, LATEST_RUN, options).raise_if_failed()
    quarantined_count = warehouse.table(Layer.QUARANTINE, "order_items").row_count
    assert quarantined_count > 0
    assert (
        quarantined_count + fact_table(warehouse).row_count
        == warehouse.table(Layer.STAGING, "order_items").row_count
    )


def test_reconcile_fact_matches_rebuild_and_is_idempotent(feed, after_first_run):
    warehouse = after_first_run()
    lines_df = wide_rows(feed)
    assert {
        change.action
        for change in reconcile_fact(warehouse, lines_df, LATEST_RUN).collect()
    } == {
        "insert",
        "update",
        "delete",
    }
    assert to_multiset(
        fact_table(warehouse).read().select(*LINE_COLUMNS)
    ) == to_multiset(lines_df.select(*LINE_COLUMNS))
    assert reconcile_fact(warehouse, lines_df, LATEST_RUN).isEmpty()


def test_reload_fact_range_is_idempotent_and_creates_no_duplicates(
    feed, after_first_run
):
    warehouse = after_first_run()
    date_range = (datetime(2025, 12, 1), datetime(2026, 1, 1))
    first_df, second_df = (
        reload_fact_range(warehouse, wide_rows(feed), LATEST_RUN, *date_range).read()
        for _ in range(2)
    )
    assert to_multiset(first_df) == to_multiset(second_df)
    assert max(to_multiset(second_df.select("order_item_id")).values()) == 1


def test_product_updated_to_null_price_stays_staged_until_full_refresh(
    spark, tmp_path, warehouse
):
    product_versions = [
        version(FIRST_RUN, product_id=1, unit_price=Decimal(5)),
        version(PREVIOUS_RUN, product_id=1),
    ]
    feed = ChangeFeed(
        spark,
        write_feed(
            tmp_path, {"products": [*product_versions, version(unit_price=Decimal(1))]}
        ),
    )

    def stage_and_get_prices(run_at, **options):
        (result,) = stage(
            feed.at(run_at), warehouse, run_at, [STAGING_MODELS["products"]], **options
        )
        return [row.unit_price for row in result.table.read().collect()]

    assert stage_and_get_prices(FIRST_RUN) == stage_and_get_prices(PREVIOUS_RUN) == [5]
    assert stage_and_get_prices(PREVIOUS_RUN, full_refresh=True) == []


def test_ingest_loads_only_configured_tables_and_is_idempotent(feed, rows, warehouse):
    tables = [replace(PRODUCTS, target="catalogue")]
    assert [ingest(feed, warehouse, tables).upserted for _ in range(2)] == [
        len(seen(rows, "products")),
        0,
    ]
    assert list(warehouse.tables()) == [("bronze", "catalogue")]
