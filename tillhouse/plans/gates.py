"""Data quality gates: the checks that a layer must pass before the next one is built."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from tillhouse.operators.checks import (
    Check,
    NotNull,
    Relationship,
    Suite,
    Unique,
    declared_check,
    positive,
)
from tillhouse.plans.fact import FACT_TABLE
from tillhouse.plans.freshness import DAILY_FRESHNESS_POLICIES, Freshness
from tillhouse.plans.wide import WIDE_TABLE
from tillhouse.warehouse import Layer


def _primary_key_checks(column: str) -> tuple[Check, ...]:
    return Unique(column), NotNull(column)


STAGING_CHECKS: Suite = {
    "customers": (*_primary_key_checks("customer_id"), NotNull("email")),
    "stores": _primary_key_checks("store_id"),
    "products": (*_primary_key_checks("product_id"), positive("unit_price")),
    "employees": (
        *_primary_key_checks("employee_id"),
        Relationship("store_id", "stores"),
    ),
    "orders": (
        *_primary_key_checks("order_id"),
        Relationship("customer_id", "customers"),
    ),
    "order_items": (
        *_primary_key_checks("order_item_id"),
        Relationship("order_id", "orders"),
        positive("quantity"),
    ),
}

# A duplicate order line indicates join fan-out; a null id indicates an unmatched lookup.
WIDE_TABLE_CHECKS: Suite = {
    WIDE_TABLE: (
        *_primary_key_checks("order_item_id"),
        NotNull("order_id"),
        NotNull("customer_id"),
        NotNull("product_id"),
    ),
}

FACT_CHECKS: Suite = {
    FACT_TABLE: (
        *_primary_key_checks("order_item_id"),
        NotNull("order_id"),
        Relationship("customer_id", WIDE_TABLE),
        positive("quantity"),
        positive("line_amount"),
    ),
}


@dataclass(frozen=True)
class CheckResult:
    """The result of one data quality check.

    ``status`` is ``pass``, ``warn``, ``error`` or ``skipped``. ``failures`` is None for freshness and skipped checks.
    """

    layer: str
    table_name: str
    column_name: str
    check_name: str
    status: str = "skipped"
    failures: int | None = None

    @classmethod
    def of(
        cls, layer: str, table_name: str, check: Check, failures: int
    ) -> "CheckResult":
        return cls(
            layer,
            table_name,
            check.column,
            check.name,
            check.severity if failures else "pass",
            failures,
        )

    def __str__(self) -> str:
        if self.failures is None:
            return f"{self.table_name}: {self.status}"
        return f"{self.table_name}.{self.column_name} {self.check_name}: {self.failures} ({self.status})"


@dataclass(frozen=True)
class Gates:
    """Quality gate configuration: ``freshness`` policies for bronze tables and ``checks`` for each downstream layer."""

    freshness: Mapping[str, Freshness]
    checks: Mapping[str, Suite]

    @classmethod
    def read(cls, path: str | Path) -> "Gates":
        """Load gates from a JSON file, without adding the defaults.

        The top-level keys are ``freshness``, ``staging``, ``wide`` and ``gold``. Each maps table names to
        :meth:`Freshness.declared` arguments or to a list of checks in :func:`declared_check` format.
        Unknown entries raise an error.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        freshness_config = config.pop("freshness", {})
        if unknown_layers := config.keys() - standard_gates().checks.keys():
            raise ValueError(f"no gate follows {', '.join(sorted(unknown_layers))}")
        checks = {
            layer: {
                name: [declared_check(spec) for spec in check_specs]
                for name, check_specs in tables.items()
            }
            for layer, tables in config.items()
        }
        return cls(
            {
                name: Freshness.declared(**spec)
                for name, spec in freshness_config.items()
            },
            checks,
        )

    def declared(self, layer: str | None) -> list[CheckResult]:
        """Return a ``skipped`` result for each check configured for ``layer``."""
        if layer == Layer.BRONZE:
            return [
                CheckResult(layer, name, policy.loaded_at, "freshness")
                for name, policy in self.freshness.items()
            ]
        suite = self.checks.get(layer, {})
        return [
            CheckResult(layer, name, check.column, check.name)
            for name in suite
            for check in suite[name]
        ]


def standard_gates() -> Gates:
    return Gates(
        DAILY_FRESHNESS_POLICIES,
        {
            Layer.STAGING: STAGING_CHECKS,
            Layer.WIDE: WIDE_TABLE_CHECKS,
            Layer.GOLD: FACT_CHECKS,
        },
    )
