from math import sqrt
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.feeds import random_feed, seen, version, write_feed
from tests.support import to_multiset, collect_tables
from tillhouse.jobs.exploration import sandbox_sample
from tillhouse.warehouse import Layer
from tillhouse.warehouse.query import run_sql
from tillhouse.warehouse.sandbox import Sandbox


@pytest.fixture
def production(spark, warehouse):
    warehouse.table(Layer.BRONZE, "numbers").overwrite(spark.range(5))
    warehouse.table(Layer.GOLD, "numbers").overwrite(spark.range(3, 8))
    warehouse.table(Layer.WIDE, "nothing").overwrite(spark.range(0))
    return warehouse


@pytest.fixture
def sandbox(spark, tmp_path) -> Sandbox:
    return Sandbox(spark, str(tmp_path / "warehouse-sandbox"))


def test_fork_changes_are_isolated_and_discarded_by_new_fork(
    spark, production, sandbox
):
    original = collect_tables(production)
    first_fork = sandbox.fork(production)
    assert collect_tables(first_fork) == original
    first_fork.table(Layer.BRONZE, "numbers").delete(spark.range(2))
    first_fork.table(Layer.GOLD, "experiment").overwrite(spark.range(1))
    assert collect_tables(production) == original != collect_tables(sandbox.open())

    sandbox.fork(production)
    assert collect_tables(Sandbox(spark, sandbox.location).open()) == original
    assert not Path(first_fork.location).exists()


def test_drop_is_idempotent_and_only_lists_previous_run_files_as_obsolete(
    spark, production, sandbox
):
    sandbox.drop()
    fork = sandbox.fork(production)
    reopened = Sandbox(spark, sandbox.location)
    reopened.drop()
    reopened.drop()
    with pytest.raises(FileNotFoundError):
        reopened.open()
    assert reopened.obsolete_paths() == [fork.location]


def test_failed_copy_preserves_previous_fork(production, sandbox):
    def fail_copy(fork):
        raise ConnectionError(fork.location)

    previous_fork = sandbox.fork(production)
    with pytest.raises(ConnectionError):
        sandbox.replace(production.location, fail_copy)
    assert sandbox.open().location == previous_fork.location


@pytest.mark.parametrize(
    "location",
    ["{}/warehouse/", "file://{}/warehouse/gold", "{}", "{}/x/../warehouse", "{}/link"],
)
def test_fork_rejects_location_overlapping_production(
    spark, tmp_path, production, location
):
    (tmp_path / "link").symlink_to(production.location)
    with pytest.raises(ValueError, match="overlaps production"):
        Sandbox(spark, location.format(tmp_path)).fork(production)


def test_sql_resolves_layer_prefixed_tables_in_warehouse_and_sandbox(
    spark, production, sandbox
):
    sandbox.fork(production).table(Layer.GOLD, "numbers").delete(spark.range(4))
    query = """
        WITH raw AS (SELECT id FROM Bronze_Numbers) -- names are matched in any case
        SELECT id FROM raw JOIN gold_numbers USING (id) ORDER BY -id;
    """
    production_df = run_sql(production, query)
    sandbox_df = run_sql(sandbox.open(), query)
    assert (
        [row.id for row in production_df.collect()],
        [row.id for row in sandbox_df.collect()],
    ) == ([4, 3], [4])
    assert not spark.catalog.tableExists("gold_numbers")


@pytest.mark.parametrize(
    "text",
    [
        "INSERT INTO gold_numbers VALUES (1)",
        "DROP VIEW gold_numbers",
        "FROM gold_absent",
    ],
)
def test_sql_rejects_dml_ddl_and_unknown_tables(production, text):
    before = collect_tables(production)
    with pytest.raises(AnalysisException):
        run_sql(production, text)
    assert collect_tables(production) == before


def test_sample_contains_exactly_customer_related_rows_regardless_of_input_order(
    spark, tmp_path
):
    rows = random_feed(seed=8)
    sample = to_multiset(
        sandbox_sample(spark, write_feed(tmp_path / "one", rows), fraction=0.2)
    )
    reversed_feed = write_feed(
        tmp_path / "two", {name: table[::-1] for name, table in rows.items()}
    )
    assert to_multiset(sandbox_sample(spark, reversed_feed, fraction=0.2)) == sample

    def semi_join(table_name, join_key, right_rows):
        key_values = {row[join_key] for row in right_rows}
        return [
            row
            for row in seen(rows, table_name).values()
            if row[join_key] in key_values
        ]

    customers = [{"customer_id": id_} for name, id_ in sample if name == "customers"]
    orders = semi_join("orders", "customer_id", customers)
    lines = semi_join("order_items", "order_id", orders)
    employees = semi_join("employees", "employee_id", orders)
    expected = {
        "customers": customers,
        "orders": orders,
        "order_items": lines,
        "employees": employees,
        "products": semi_join("products", "product_id", lines),
        "stores": semi_join("stores", "store_id", orders + employees),
    }
    assert lines and sample == to_multiset(
        (name, row[f"{name[:-1]}_id"]) for name in expected for row in expected[name]
    )


def test_sample_selects_about_ten_percent_of_customers(spark, tmp_path):
    customers = [version(customer_id=10 * i) for i in range(10_000)]
    sample_size = sandbox_sample(
        spark, write_feed(tmp_path, {"customers": customers})
    ).count()
    assert abs(sample_size - 1000) <= 1.2 * sqrt(len(customers))


def test_sql_results_can_only_be_written_to_sandbox(production, sandbox):
    before = collect_tables(production)
    sandbox.fork(production)
    run_sql(sandbox, "SELECT sum(id) AS total FROM gold_numbers", into="totals")
    run_sql(
        sandbox,
        "SELECT id + total AS id FROM gold_numbers, totals WHERE id < 5",
        into="gold_numbers",
    )
    reopened = Sandbox(sandbox.spark, sandbox.location)
    assert to_multiset(
        run_sql(reopened, "FROM gold_numbers UNION FROM totals")
    ) == to_multiset([(28,), (29,), (25,)])
    with pytest.raises(PermissionError, match="only in a sandbox"):
        run_sql(production, "SELECT 1 AS id", into="gold_numbers")
    with pytest.raises(ValueError, match="no table name"):
        run_sql(sandbox, "SELECT 1 AS id", into="../../../warehouse/gold/numbers")
    assert collect_tables(production) == before
