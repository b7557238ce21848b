"""Pure-Python reference implementation of the CSV parsing and load validation rules."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

from tillhouse.model import OPERATIONAL_TABLES, SourceTable


def split_csv_record(record: str) -> list[str | None]:
    fields, value, state = [], "", "start"
    for char in record + ",":
        if state == "quoted":
            value, state = (value, "closed") if char == '"' else (value + char, state)
        elif char == ",":
            fields.append(None if state == "start" else value)
            value, state = "", "start"
        elif char == '"' and state != "bare":
            value = value + '"' * (state == "closed")
            state = "quoted"
        elif char in '"\r\n' or state == "closed":
            raise ValueError(record)
        else:
            value, state = value + char, "bare"
    if state != "start":
        raise ValueError(record)
    return fields


def _is_digit_string(text: str, max_digits: int = 999) -> bool:
    return text.isascii() and text.isdigit() and len(text) <= max_digits


def parse_value(text: str | None, data_type: str):
    if text is None or data_type == "string":
        return text
    integer_part, point, fraction = text.removeprefix("-").partition(".")
    limit = {"int": 2**31, "bigint": 2**63}.get(data_type)
    if (
        limit
        and _is_digit_string(integer_part)
        and not point
        and -limit <= int(text) < limit
    ):
        return int(text)
    if (
        data_type == "decimal(10,2)"
        and _is_digit_string(integer_part, 8)
        and (not point or _is_digit_string(fraction, 2))
    ):
        return Decimal(text)
    if data_type == "boolean" and text in ("true", "false"):
        return text == "true"
    if data_type == "date" and str(date.fromisoformat(text)) == text:
        return date.fromisoformat(text)
    if (
        data_type == "timestamp_ntz"
        and len(text) == 19
        and str(datetime.fromisoformat(text)) == text
    ):
        return datetime.fromisoformat(text)
    raise ValueError(text)


def parse(
    record: str, schema: dict[str, str], last_field_default: datetime | None = None
) -> dict | None:
    """Parse a CSV record into a dict keyed by column name, or return ``None`` if it is malformed."""
    try:
        fields = split_csv_record(record)
        if last_field_default and len(fields) == len(schema) - 1:
            fields.append(str(last_field_default))
        return {
            name: parse_value(field, data_type)
            for field, (name, data_type) in zip(fields, schema.items(), strict=True)
        }
    except ValueError:
        return None


class ReferenceExportValidator:
    """Reference validator for each table's raw CSV records."""

    def __init__(self, records_by_table: dict[str, list[str]], loaded_at: datetime):
        self.rows = {
            table: [
                parse(record, table.columns, loaded_at)
                for record in records_by_table.get(table.name, [])
            ]
            for table in OPERATIONAL_TABLES
        }
        self.ids = {
            table: Counter(row[table.key] for row in rows if row)
            for table, rows in self.rows.items()
        }

    def faults(self, table: SourceTable, row: dict | None) -> list[str]:
        if row is None:
            return ["malformed"]
        checks = {
            "null_required": None in (row[table.key], row["updated_at"]),
            "repeated_key": row[table.key] is not None
            and self.ids[table][row[table.key]] > 1,
        }
        for column, parent in table.parents.items():
            checks[f"unknown_{column[:-3]}"] = (
                row[column] is not None and row[column] not in self.ids[parent]
            )
        return [error for error, failed in checks.items() if failed]

    def fates(self) -> dict[SourceTable, list[str | None]]:
        """Return each record's rejection reason (``None`` if it loads), cascading rejections to child records."""
        reasons, loaded_keys = {}, {}
        for table, rows in self.rows.items():
            reasons[table] = []
            for row in rows:
                errors = [
                    e if "unknown" not in e else "unknown_parent"
                    for e in self.faults(table, row)
                ]
                if row and any(
                    row[column] not in loaded_keys[parent]
                    for column, parent in table.parents.items()
                ):
                    errors.append("rejected_parent")
                reasons[table].append(next(iter(errors), None))
            loaded_keys[table] = {
                None,
                *(
                    row[table.key]
                    for row, reason in zip(rows, reasons[table])
                    if not reason
                ),
            }
        return reasons

    def report(self) -> list[tuple]:
        is_loaded, report = {}, []
        for table, rows in self.rows.items():
            error_types = ("malformed", "null_required", "repeated_key", "unknown")
            counts = [
                sum(error in " ".join(self.faults(table, row)) for row in rows)
                for error in error_types
            ]
            is_loaded[table] = not any(counts) and all(
                is_loaded[parent] for parent in table.parents.values()
            )
            report.append(
                (
                    table.name,
                    len(rows),
                    *counts,
                    is_loaded[table],
                    len(rows) * is_loaded[table],
                )
            )
        return report
