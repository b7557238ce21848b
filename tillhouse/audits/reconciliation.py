"""Reconcile warehouse tables with the source and measure the revenue impact of discrepancies."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.sales import Sales
from tillhouse.defaults import RUN_TIMES
from tillhouse.functions.money import TOTAL_TYPE, line_amount, total
from tillhouse.functions.times import truncate_to_month
from tillhouse.model import OPERATIONAL_TABLES, ORDER_ITEMS, ORDERS, SourceTable
from tillhouse.operators.differences import diff_rows
from tillhouse.operators.joins import with_membership_flag
from tillhouse.plans.fact import FACT_KEY, merge_fact
from tillhouse.plans.ingest import ingest
from tillhouse.scratch import materialize
from tillhouse.session import union_all
from tillhouse.sources import ChangeFeed
from tillhouse.warehouse import Layer, scratch_warehouse

# Map each diff action to the discrepancy it would fix in the stored table.
_PROBLEM_EXPR = "CASE action WHEN 'insert' THEN 'missing' WHEN 'delete' THEN 'extra' ELSE 'stale' END AS problem"


def cdc_missed_changes(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Find rows that ingestion at ``run_times`` misses or leaves stale because they arrived with an old cursor value.

    Compares all bronze columns with the source as of the last run. The result lists the rows to re-ingest.
    """
    feed = ChangeFeed(spark, folder)
    warehouse = scratch_warehouse(spark)
    for run_at in run_times:
        ingest(feed.at(run_at), warehouse)

    def find_mismatches(table: SourceTable) -> DataFrame:
        bronze_df = warehouse.copy_of(Layer.BRONZE, table).read()
        source_df = feed.at(run_times[-1]).rows(table)
        return diff_rows(bronze_df, source_df, table.key, table.attributes).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS row_id",
            _PROBLEM_EXPR,
            f"new.{table.cursor} AS source_updated_at",
            f"old.{table.cursor} AS bronze_updated_at",
        )

    return union_all(map(find_mismatches, OPERATIONAL_TABLES))


def fact_drift_audit(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Find lines that differ between a fact table merged incrementally at ``run_times`` and a full rebuild.

    Each line is labelled ``missing``, ``extra`` or ``stale``. Both amounts are included to help decide whether a
    repair is needed.
    """
    feed = ChangeFeed(spark, folder)
    warehouse = scratch_warehouse(spark)
    *earlier_runs, last_run = run_times
    for run_at in earlier_runs:
        merge_fact(warehouse, Sales(feed.at(run_at)).lines(), run_at)
    rebuilt = materialize(Sales(feed.at(last_run)).lines())
    merged = merge_fact(warehouse, rebuilt, last_run).read()
    diff_columns = ("order_id", "order_date", "order_status", "quantity", "unit_price")
    diff = diff_rows(
        merged.select(FACT_KEY, *diff_columns),
        rebuilt.select(FACT_KEY, *diff_columns),
        FACT_KEY,
        diff_columns,
    )
    return diff.select(
        FACT_KEY,
        F.expr(_PROBLEM_EXPR),
        line_amount("old").alias("fact_amount"),
        line_amount("new").alias("source_amount"),
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts and amounts for all order line change records, by update month and processing outcome.

    Each record is a duplicate (``repeat``), ``superseded`` by a later version, rejected (``bad_quantity``,
    ``bad_price`` or ``no_order``), or loaded into the fact table (``in_fact``).

    Offsetting ledger entries avoid having to rank the versions of each line. Every distinct version is first counted
    as superseded; each current version is then subtracted from that total and added to its actual outcome.
    """
    feed = ChangeFeed(spark, folder)
    changes = feed.versions(ORDER_ITEMS)
    order_ids = feed.versions(ORDERS).select("order_id")
    current_lines = with_membership_flag(
        feed.rows(ORDER_ITEMS), "order_id", order_ids, "has_order"
    )
    outcome = F.expr(
        "CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'"
        " WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price'"
        " WHEN NOT has_order THEN 'no_order' ELSE 'in_fact' END"
    )
    entries = [
        _build_ledger_entries(
            changes.groupBy(changes.columns).count(),
            "count",
            "'superseded', 1, 'repeat', count - 1",
        ),
        _build_ledger_entries(
            current_lines.withColumn("own_fate", outcome),
            "own_fate",
            "'superseded', -1, own_fate, 1",
        ),
    ]
    return (
        union_all(entries)
        .groupBy("change_month", "fate")
        .agg(F.sum("row_count").alias("row_count"), total("amount").alias("amount"))
        .filter("row_count > 0")
    )


def _build_ledger_entries(
    lines: DataFrame, group_key: str, outcome_weights: str
) -> DataFrame:
    """Aggregate ``lines`` into ledger entries. ``outcome_weights`` is a SQL list of outcome, multiplier pairs."""
    return (
        lines.groupBy(truncate_to_month("updated_at").alias("change_month"), group_key)
        .agg(F.count("*").alias("lines"), total(line_amount()).alias("money"))
        .selectExpr("*", f"explode(map({outcome_weights})) AS (fate, times)")
        .selectExpr(
            "change_month",
            "fate",
            "lines * times AS row_count",
            f"CAST(coalesce(money, 0) * times AS {TOTAL_TYPE}) AS amount",
        )
    )
