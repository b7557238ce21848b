"""Source freshness checks based on the age of each table's latest row."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import OPERATIONAL_TABLES
from tillhouse.session import union_all
from tillhouse.warehouse import Layer, Warehouse


@dataclass(frozen=True)
class Freshness:
    """A table's freshness policy: its load timestamp column and the warning and error age thresholds."""

    loaded_at: str = "updated_at"
    warn_after: timedelta = timedelta(hours=24)
    error_after: timedelta = timedelta(hours=48)

    @classmethod
    def declared(
        cls, loaded_at: str, warn_after_hours: float, error_after_hours: float
    ) -> "Freshness":
        return cls(
            loaded_at,
            timedelta(hours=warn_after_hours),
            timedelta(hours=error_after_hours),
        )

    def status(self, last_loaded_at: datetime | None, now: datetime) -> str:
        """Return ``pass``, ``warn`` or ``error``. Thresholds must be strictly exceeded; an empty table is an error."""
        if last_loaded_at is None or now - last_loaded_at > self.error_after:
            return "error"
        return "warn" if now - last_loaded_at > self.warn_after else "pass"


DAILY_FRESHNESS_POLICIES = {
    table.name: Freshness(table.cursor) for table in OPERATIONAL_TABLES
}


def get_latest_load_times(
    policies: Mapping[str, Freshness], tables: Mapping[str, DataFrame]
) -> dict[str, datetime | None]:
    """Return the latest load time of each table that has a policy, using a single Spark job."""
    max_dfs = [
        tables[name].agg(
            F.lit(name).alias("name"),
            F.max(policy.loaded_at).cast("timestamp_ntz").alias("newest"),
        )
        for name, policy in policies.items()
    ]
    return dict(union_all(max_dfs).collect()) if max_dfs else {}


def check_bronze_freshness(
    warehouse: Warehouse, policies: Mapping[str, Freshness], now: datetime
) -> dict[str, str]:
    """Return the status of each bronze table with a policy. Tables whose time column is ``loaded_at`` need no scan."""
    bronze_tables = {name: warehouse.table(Layer.BRONZE, name) for name in policies}
    to_scan = {
        name: policy
        for name, policy in policies.items()
        if bronze_tables[name].exists
        and policy.loaded_at != bronze_tables[name].layout.time_column
    }
    latest_load_times = {name: table.newest for name, table in bronze_tables.items()}
    latest_load_times |= get_latest_load_times(
        to_scan, {name: bronze_tables[name].read() for name in to_scan}
    )
    return {
        name: policy.status(latest_load_times[name], now)
        for name, policy in policies.items()
    }
