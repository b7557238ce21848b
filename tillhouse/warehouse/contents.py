"""Table metadata: Parquet data folders, partition layout, schema and statistics."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql.types import StructType

# Rows are partitioned by month (e.g. 202603), with reserved partitions for undated and deleted rows.
MONTH_COLUMN = "_month"
UNDATED_PARTITION = 0
DELETED_PARTITION = -1


def to_month_key(timestamp: datetime) -> int:
    return timestamp.year * 100 + timestamp.month


@dataclass(frozen=True)
class Layout:
    """A table's time column and whether the table is partitioned by month."""

    time_column: str | None = None
    monthly: bool = False

    @property
    def day(self) -> str:
        """The SQL expression for a row's date."""
        return f"date(`{self.time_column}`)" if self.time_column else "date(NULL)"

    @property
    def month(self) -> str:
        """The SQL expression for a row's partition value."""
        return (
            f"coalesce(year({self.day}) * 100 + month({self.day}), {UNDATED_PARTITION})"
            if self.monthly
            else str(UNDATED_PARTITION)
        )


@dataclass(frozen=True)
class WriteEntry:
    """Metadata for one write: its folder, month partitions, timestamp upper bound and count of earlier rows deleted."""

    folder: str
    months: Sequence[int]
    newest: datetime | None
    drops: int


@dataclass(frozen=True)
class Contents:
    """Table manifest listing its ``writes``, oldest first, and its total (``rows``) and ``undated`` row counts.

    ``newest`` is the maximum value of the time column, and ``batch`` is the id of the last micro-batch written.
    All row ids are less than ``next_row``.
    """

    layout: Layout
    writes: Sequence[WriteEntry] = ()
    schema: StructType = field(default_factory=StructType)
    rows: int = 0
    undated: int = 0
    newest: datetime | None = None
    batch: int | None = None
    next_row: int = 0

    @classmethod
    def from_json(cls, data: dict) -> "Contents":
        parsed = {
            "writes": [
                WriteEntry(**write | {"newest": _parse_timestamp(write["newest"])})
                for write in data["writes"]
            ],
            "schema": StructType.fromJson(data["schema"]),
            "layout": Layout(**data["layout"]),
            "newest": _parse_timestamp(data["newest"]),
        }
        return cls(**data | parsed)

    def to_json(self) -> dict:
        return vars(self) | {
            "writes": [
                vars(write) | {"newest": _format_timestamp(write.newest)}
                for write in self.writes
            ],
            "schema": self.schema.jsonValue(),
            "layout": vars(self.layout),
            "newest": _format_timestamp(self.newest),
        }

    def schema_with(self, incoming_schema: StructType) -> StructType:
        """Return the table schema with new columns from ``incoming_schema`` appended. Type changes are rejected."""
        columns = {column.name: column for column in self.schema}
        for column in incoming_schema.toNullable():
            stored_type = columns.setdefault(
                column.name, column
            ).dataType.simpleString()
            if stored_type != column.dataType.simpleString():
                raise ValueError(
                    f"{column.name} is stored as {stored_type}; rebuild the table to change its type"
                )
        return StructType(list(columns.values()))


def _parse_timestamp(text: str | None) -> datetime | None:
    return None if text is None else datetime.fromisoformat(text)


def _format_timestamp(timestamp: datetime | None) -> str | None:
    return None if timestamp is None else timestamp.isoformat()
