"""Exact decimal arithmetic for monetary amounts, with no floating-point conversions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(31,2)"


def line_amount(line: str | None = None) -> Column:
    """Return quantity times unit price for the row or its ``line`` struct, with enough precision to avoid overflow."""
    return F.expr(line_amount_sql(line))


def line_amount_sql(line: str | None = None) -> str:
    """Return the SQL expression for :func:`line_amount`."""
    prefix = f"{line}." if line else ""
    return f"CAST({prefix}quantity * {prefix}unit_price AS decimal(21,2))"


def total(amount: Column | str) -> Column:
    """Sum ``amount`` as ``TOTAL_TYPE``, so sums of line amounts and of subtotals have the same type."""
    return F.sum(amount).cast(TOTAL_TYPE)
