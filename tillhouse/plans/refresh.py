"""Daily refresh pipeline from source changes to dimension and fact tables, with a quality gate after each layer."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tillhouse.model import OPERATIONAL_TABLES
from tillhouse.operators.checks import count_failures, tables_needed
from tillhouse.operators.join_spec import JoinSpec
from tillhouse.plans.dimensions import DIMENSIONS, Dimension, snapshot_dimensions
from tillhouse.plans.fact import merge_wide_table
from tillhouse.plans.freshness import check_bronze_freshness
from tillhouse.plans.gates import CheckResult, Gates, standard_gates
from tillhouse.plans.ingest import NO_LOOKBACK, ingest
from tillhouse.plans.quarantine import merge_screened_lines, validate_staging
from tillhouse.plans.staging import stage, read_staged_tables
from tillhouse.plans.wide import ORDER_LINES, WIDE_TABLE, build_wide_table
from tillhouse.sources import Source, StoredSource
from tillhouse.warehouse import Layer, Warehouse

log = logging.getLogger(__name__)

_LAYER_BY_CHECK_STEP = {
    "source_freshness": Layer.BRONZE,
    "staging_checks": Layer.STAGING,
    "wide_table_checks": Layer.WIDE,
    "fact_checks": Layer.GOLD,
}


@dataclass(frozen=True)
class RefreshOptions:
    """Options for a refresh run.

    ``lookback`` extends the incremental window of bronze, staging and the fact table to catch late-arriving rows.
    ``full_refresh`` rebuilds staging and the fact table. With ``quarantine``, staged rows that would fail a gate are
    quarantined and excluded from downstream steps. ``gates`` can be loaded from a file with :meth:`Gates.read`.
    """

    wide_spec: JoinSpec = field(default_factory=lambda: ORDER_LINES)
    dimensions: Sequence[Dimension] = DIMENSIONS
    gates: Gates = field(default_factory=standard_gates)
    lookback: timedelta = NO_LOOKBACK
    full_refresh: bool = False
    quarantine: bool = False


@dataclass(frozen=True)
class StepResult:
    """The result of one pipeline step. ``status`` is ``ok``, ``failed`` or ``skipped``.

    Write steps report the resulting ``row_count`` of their tables. Quality gates report the results of their
    ``checks`` and the number of ``failures`` that stopped the run.
    """

    status: str
    row_count: int | None = None
    failures: int | None = None
    checks: Sequence[CheckResult] = ()

    @property
    def findings(self) -> list[str]:
        """One message per error or warning."""
        return [
            str(check) for check in self.checks if check.status in ("warn", "error")
        ]


class RefreshFailedError(RuntimeError):
    """A failed quality gate stopped the refresh."""


@dataclass(frozen=True)
class RefreshReport:
    run_at: datetime
    steps: Mapping[str, StepResult]

    @property
    def failed_step(self) -> str | None:
        return next(
            (name for name, result in self.steps.items() if result.status == "failed"),
            None,
        )

    def raise_if_failed(self) -> None:
        if self.failed_step:
            raise RefreshFailedError(
                f"{self.failed_step} failed: {'; '.join(self.steps[self.failed_step].findings)}"
            )


def refresh(
    source: Source,
    warehouse: Warehouse,
    run_at: datetime,
    options: RefreshOptions | None = None,
) -> RefreshReport:
    """Bring ``warehouse`` up to date with ``source``.

    A failed gate skips all downstream steps without rolling back its own layer. Steps are idempotent and pass
    data only through stored tables, so to recover from a crash, rerun with the same ``run_at``.
    """
    options = options or RefreshOptions()
    results = {}
    stopped = False
    for name, step in _RefreshRun(source, warehouse, run_at, options).steps().items():
        skipped_result = StepResult(
            "skipped", checks=options.gates.declared(_LAYER_BY_CHECK_STEP.get(name))
        )
        results[name] = result = skipped_result if stopped else step()
        stopped = result.status != "ok"
        log.info(
            "%s %s: %s %s", run_at, name, result.status, "; ".join(result.findings)
        )
    return RefreshReport(run_at, results)


@dataclass
class _RefreshRun:
    """The steps and shared state of one refresh run.

    ``accepted`` maps table names to the staged rows available to downstream steps and the wide table built from them.
    """

    source: Source
    warehouse: Warehouse
    run_at: datetime
    options: RefreshOptions
    accepted: dict[str, DataFrame] = field(default_factory=dict)

    def steps(self) -> dict[str, Callable[[], StepResult]]:
        return {
            "cdc_ingest": self.ingest,
            "source_freshness": self.check_freshness,
            "staging_refresh": self.stage,
            **({"quarantine": self.quarantine} if self.options.quarantine else {}),
            "staging_checks": lambda: self.check(Layer.STAGING),
            "wide_table_build": self.build_wide,
            "wide_table_checks": lambda: self.check(Layer.WIDE),
            "dimension_snapshots": self.snapshot,
            "fact_orders_merge": self.merge_fact,
            "fact_checks": lambda: self.check(Layer.GOLD),
        }

    def ingest(self) -> StepResult:
        report = ingest(
            self.source, self.warehouse, OPERATIONAL_TABLES, self.options.lookback
        )
        return StepResult("ok", sum(result.bronze_rows for result in report.tables))

    def check_freshness(self) -> StepResult:
        gates = self.options.gates
        statuses = check_bronze_freshness(self.warehouse, gates.freshness, self.run_at)
        return _summarize_checks(
            [
                replace(check, status=statuses[check.table_name])
                for check in gates.declared(Layer.BRONZE)
            ]
        )

    def stage(self) -> StepResult:
        bronze = StoredSource(self.warehouse, Layer.BRONZE)
        options = self.options
        results = stage(
            bronze,
            self.warehouse,
            self.run_at,
            lookback=options.lookback,
            full_refresh=options.full_refresh,
        )
        self.accepted = read_staged_tables(self.warehouse)
        return StepResult("ok", sum(result.table.row_count for result in results))

    def quarantine(self) -> StepResult:
        self.accepted = validate_staging(self.warehouse)
        return StepResult(
            "ok",
            sum(
                self.warehouse.table(Layer.QUARANTINE, name).row_count
                for name in self.accepted
            ),
        )

    def check(self, layer: Layer) -> StepResult:
        suite = self.options.gates.checks.get(layer, {})
        stored_dfs = {
            name: self.warehouse.table(layer, name).read()
            for name in tables_needed(suite) - set(self.accepted)
        }
        failure_counts = count_failures(suite, self.accepted | stored_dfs)
        return _summarize_checks(
            [CheckResult.of(layer, *outcome) for outcome in failure_counts]
        )

    def build_wide(self) -> StepResult:
        wide = build_wide_table(self.warehouse, self.accepted, self.options.wide_spec)
        self.accepted[WIDE_TABLE] = wide.read()
        return StepResult("ok", wide.row_count)

    def snapshot(self) -> StepResult:
        snapshots = snapshot_dimensions(
            self.warehouse, self.accepted, self.run_at, self.options.dimensions
        )
        return StepResult("ok", sum(snapshot.row_count for snapshot in snapshots))

    def merge_fact(self) -> StepResult:
        merge_fn = merge_screened_lines if self.options.quarantine else merge_wide_table
        fact = merge_fn(
            self.warehouse,
            self.run_at,
            self.options.lookback,
            self.options.full_refresh,
        )
        return StepResult("ok", fact.row_count)


def _summarize_checks(checks: Sequence[CheckResult]) -> StepResult:
    """Aggregate check results into a step result. A freshness error counts as one failure."""
    failures = sum(check.failures or 1 for check in checks if check.status == "error")
    return StepResult("failed" if failures else "ok", failures=failures, checks=checks)
