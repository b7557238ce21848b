"""Quarantine rows that would fail a quality gate, so that one invalid row does not block the pipeline."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import first_matching_label
from tillhouse.model import (
    CUSTOMERS,
    EMPLOYEES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    STORES,
    SourceTable,
)
from tillhouse.operators.checks import Relationship
from tillhouse.operators.joins import is_broadcastable, select_distinct_keys
from tillhouse.plans.fact import (
    FACT_KEY,
    build_fact_rows,
    fact_table,
    merge_wide_table,
    read_incremental_lines,
)
from tillhouse.plans.staging import STAGING_MODELS
from tillhouse.plans.wide import wide_table
from tillhouse.scratch import materialize
from tillhouse.session import map_concurrently
from tillhouse.sources import Source, StoredSource
from tillhouse.warehouse import Layer, Table, Warehouse


@dataclass(frozen=True)
class QuarantineRule:
    """Conditions for quarantining a row of ``table``. The first matching reason is recorded.

    ``faults`` maps reasons to SQL conditions. ``orphans`` maps reasons to foreign keys that must reference a valid
    row, so rejections cascade from parents to children. ``null_parents`` allows null foreign keys.
    """

    table: SourceTable
    faults: Mapping[str, str] = field(default_factory=dict)
    orphans: Mapping[str, str] = field(default_factory=dict)
    null_parents: bool = False

    def split(
        self, df: DataFrame, valid_dfs: Mapping[str, DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Split the materialized ``df`` into valid rows and invalid rows with a ``reason`` column.

        Only distinct foreign key values are joined to the parent table. Rows are then checked against the orphan
        keys, so valid rows are neither shuffled nor copied as long as those keys are small enough to broadcast.
        """
        reasons = dict(self.faults)
        flagged_df = df
        can_broadcast = True
        valid_df = df.filter(_first_failure_reason(self.faults).isNull())
        for reason, column in self.orphans.items():
            parent = self.table.parents[column]
            violations_df = Relationship(column, parent.name, parent.key).violations(
                df, valid_dfs
            )
            orphan_keys_df = materialize(violations_df.select(column))
            can_broadcast = can_broadcast and is_broadcastable(orphan_keys_df)
            flagged_df = flagged_df.join(
                orphan_keys_df.withColumn(f"_unknown_{column}", F.lit(True)),
                column,
                "left",
            )
            reasons[reason] = f"_unknown_{column}" + (
                "" if self.null_parents else f" OR {column} IS NULL"
            )
            valid_df = (
                valid_df if self.null_parents else valid_df.dropna(subset=column)
            ).join(orphan_keys_df, column, "left_anti")
        invalid_df = flagged_df.select(
            *df.columns, _first_failure_reason(reasons).alias("reason")
        ).filter("reason IS NOT NULL")
        return valid_df if can_broadcast else materialize(valid_df), invalid_df


def _first_failure_reason(conditions: Mapping[str, str]) -> Column:
    return first_matching_label(
        {reason: F.expr(condition) for reason, condition in conditions.items()}
    )


# Rules are grouped in dependency order: each group depends only on tables in earlier groups.
QUARANTINE_RULES = (
    (
        QuarantineRule(CUSTOMERS, faults={"null_email": "email IS NULL"}),
        QuarantineRule(STORES),
        QuarantineRule(
            PRODUCTS, faults={"bad_price": "unit_price IS NULL OR unit_price <= 0"}
        ),
    ),
    (
        QuarantineRule(EMPLOYEES, orphans={"no_store": "store_id"}, null_parents=True),
        QuarantineRule(ORDERS, orphans={"no_customer": "customer_id"}),
    ),
    (
        QuarantineRule(
            ORDER_ITEMS,
            faults={
                "bad_quantity": "quantity IS NULL OR quantity <= 0",
                "bad_price": "unit_price IS NULL OR unit_price <= 0",
            },
            orphans={"no_order": "order_id", "no_product": "product_id"},
        ),
    ),
)


def quarantine_invalid_rows(
    source: Source, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite the quarantine layer with the invalid rows of ``source``, keeping all columns and adding a reason.

    Returns the valid rows in the staging schema, keyed by table name. They pass the staging and wide gates.
    """
    invalid_dfs, valid_dfs = {}, {}

    def apply_rule(rule: QuarantineRule) -> tuple[str, DataFrame, DataFrame]:
        df = source.rows(rule.table)
        # The rows are read several times, so they must be materialized to keep those reads cheap and consistent.
        materialized_df = df if isinstance(source, StoredSource) else materialize(df)
        return rule.table.name, *rule.split(materialized_df, valid_dfs)

    def write_quarantine_table(name: str) -> None:
        warehouse.table(Layer.QUARANTINE, name).overwrite(invalid_dfs[name])

    for rule_group in QUARANTINE_RULES:
        for name, valid_df, invalid_df in map_concurrently(
            warehouse.spark, apply_rule, rule_group
        ):
            valid_dfs[name], invalid_dfs[name] = (
                STAGING_MODELS[name].clean(valid_df),
                invalid_df,
            )
    map_concurrently(warehouse.spark, write_quarantine_table, invalid_dfs)
    return valid_dfs


def validate_staging(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Revalidate all staged rows, so that a row leaves quarantine once it or its parent is fixed.

    The keys of currently quarantined order lines are saved first, and retained until a fact merge reprocesses them.
    """
    quarantine_table = warehouse.table(Layer.QUARANTINE, ORDER_ITEMS.name)
    if quarantine_table.row_count:
        _previously_quarantined_table(warehouse).append(
            quarantine_table.read().select(FACT_KEY)
        )
    return quarantine_invalid_rows(StoredSource(warehouse, Layer.STAGING), warehouse)


def merge_screened_lines(
    warehouse: Warehouse, run_at: datetime, lookback: timedelta, full_refresh: bool
) -> Table:
    """Upsert the wide table into the fact table, deleting quarantined order lines in the same merge.

    Two kinds of line are reprocessed regardless of order date: those released from quarantine, and those whose
    customer in the fact table is no longer in the wide table because the order was reassigned.
    """
    fact = fact_table(warehouse)
    previously_quarantined = _previously_quarantined_table(warehouse)
    if full_refresh or not fact.exists:
        fact = merge_wide_table(warehouse, run_at, full_refresh=True)
    else:
        wide_df = wide_table(warehouse).read()
        reprocess_keys_df = (
            fact.read()
            .join(
                select_distinct_keys(wide_df, "customer_id"), "customer_id", "left_anti"
            )
            .select(FACT_KEY)
        )
        if previously_quarantined.row_count:
            reprocess_keys_df = reprocess_keys_df.union(previously_quarantined.read())
        lines_df = read_incremental_lines(warehouse, lookback).unionByName(
            wide_df.join(materialize(reprocess_keys_df), FACT_KEY, "left_semi")
        )
        quarantined_df = (
            warehouse.table(Layer.QUARANTINE, ORDER_ITEMS.name)
            .read()
            .selectExpr(FACT_KEY, "true AS held")
        )
        fact.merge(
            build_fact_rows(lines_df, run_at).unionByName(
                quarantined_df, allowMissingColumns=True
            ),
            [FACT_KEY],
            delete="held",
        )
    if previously_quarantined.row_count:
        previously_quarantined.overwrite(previously_quarantined.read().limit(0))
    return fact


def _previously_quarantined_table(warehouse: Warehouse) -> Table:
    return warehouse.table(Layer.STATE, "formerly_quarantined_lines")
