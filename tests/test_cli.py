import json
from pathlib import Path

import pytest

from tests.support import assert_matches_sql_definition
from tillhouse.analytics.revenue import revenue_by_store_category
from tillhouse.catalog import discover_jobs
from tillhouse.cli import main
from tillhouse.plans.wide import ORDER_LINES
from tillhouse.streaming.reviews import reviews_stream_latest
from tillhouse.warehouse import Layer

# Synthetic CSV records, keyed by table name.
EXPORT = {
    "customers": "1,Ada,Lane,ada@shop.invalid,,,Plus",
    "stores": "1,North,,,Plains,,",
    "products": "1,Tea,Pantry,,,1.50,true",
    "employees": "1,Cy,Moor,1,,,true",
    "orders": "1,1,1,1,2026-01-01 10:00:00,Placed",
    "order_items": "1,1,1,3,1.50\n2,1,1,1,0.25",
}
RUN_AT = ("--run-at", "2026-01-02 03:00")


def write_export(export_dir, export):
    for name, records in export.items():
        (export_dir / f"{name}.csv").write_text(f"header\n{records}\n")


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0) -> str:
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_csv_load_to_sandbox_query(run, tmp_path, warehouse):
    warehouse_dir = warehouse.location
    sandbox_dir = tmp_path / "sandbox"
    spec_path = tmp_path / "spec.json"
    write_export(tmp_path, EXPORT)
    columns = {**ORDER_LINES.columns, "region": "store.region"}
    spec_path.write_text(
        json.dumps(vars(ORDER_LINES) | {"columns": columns}, default=vars)
    )

    run("load", tmp_path, warehouse_dir, *RUN_AT)
    assert "fact_checks\tok" in run(
        "refresh",
        warehouse_dir,
        "--source",
        warehouse_dir,
        "--wide-spec",
        spec_path,
        *RUN_AT,
    )
    assert "source_freshness\tfailed" in run(
        "refresh",
        warehouse_dir,
        "--source",
        warehouse_dir,
        "--run-at",
        "2026-02-01",
        status=1,
    )
    run("repair", warehouse_dir, *RUN_AT)
    run("repair", warehouse_dir, "--range", "2026-01-01", "2026-02-01", *RUN_AT)
    assert "dim_orders: 0 keys" in run("inspect", warehouse_dir)
    assert "gold/fact_orders" in run("compact", warehouse_dir)
    assert "4.75" in run("run", "revenue_by_store_category", warehouse_dir)
    assert "4.75" in run("report", warehouse_dir)

    quality_checks = {
        "gold": {
            "dim_products": [
                {"check": "accepted_range", "column": "unit_price", "maximum": 1.49}
            ]
        }
    }
    (tmp_path / "gates.json").write_text(json.dumps(quality_checks))
    output = run(
        "refresh",
        warehouse_dir,
        "--source",
        warehouse_dir,
        "--wide-spec",
        spec_path,
        "--gates",
        tmp_path / "gates.json",
        status=1,
    )
    assert "fact_checks\tfailed\tdim_products.unit_price accepted_range: 1" in output

    run("fork", warehouse_dir, sandbox_dir)
    query = "SELECT region || ' ' || sum(line_amount) FROM wide_obt GROUP BY region"
    assert "Plains 4.75" in run("sql", sandbox_dir, query, "--sandbox")
    run(
        "sql",
        sandbox_dir,
        query.replace("FROM", "AS line FROM"),
        "--sandbox",
        "--into",
        "by_region",
    )
    assert "Plains 4.75" in run("sql", sandbox_dir, "FROM by_region", "--sandbox")
    run("sql", warehouse_dir, "SELECT 1 AS one", "--into", "wide_obt", status=1)
    run("fork", warehouse_dir, sandbox_dir, "--sample", 1)
    assert "Tea" in run("sql", sandbox_dir, "FROM operational_products", "--sandbox")
    run("drop-fork", sandbox_dir)


def test_load_rejects_invalid_export_unless_quarantine_is_enabled(
    run, tmp_path, warehouse
):
    write_export(tmp_path, EXPORT | {"order_items": "1,1,1,3,1.50\n2,9,1,1,0.25"})
    run("load", tmp_path, warehouse.location, status=1)
    assert not warehouse.table(Layer.OPERATIONAL, "order_items").exists
    assert "unknown_parent: 1" in run(
        "load", tmp_path, warehouse.location, "--quarantine"
    )
    assert warehouse.table(Layer.OPERATIONAL, "order_items").row_count == 1


def test_set_option_overrides_job_parameters(run, odd_feed):
    output = run(
        "run",
        "source_freshness",
        odd_feed,
        "--set",
        "check_times=2030-01-01 08:00,2031-01-01",
    )
    assert "2030-01-01 08:00:00" in output and "2031-01-01 00:00:00" in output
    with pytest.raises(ValueError, match="no parameter colour"):
        run("run", "source_freshness", odd_feed, "--set", "colour=red")


def test_output_option_writes_report_as_parquet(run, spark, odd_feed, tmp_path):
    run("run", "revenue_by_store_category", odd_feed, "--output", tmp_path / "report")
    assert_matches_sql_definition(
        spark.read.parquet(str(tmp_path / "report")),
        revenue_by_store_category,
        odd_feed,
    )


def test_stream_stops_after_processing_available_data(run, odd_feed, warehouse):
    run(
        "stream",
        "latest_reviews",
        odd_feed,
        warehouse.location,
        "--max-bytes-per-batch",
        1000,
    )
    assert_matches_sql_definition(
        warehouse.table(Layer.STAGING, "reviews").read(),
        reviews_stream_latest,
        odd_feed,
    )


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_jobs() if f"| `{name}` |" not in job_docs] == []
