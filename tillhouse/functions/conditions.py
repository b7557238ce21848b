"""Multi-column conditional expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_safe_equal(
    left_alias: str, right_alias: str, columns: Iterable[str]
) -> Column:
    """Build a null-safe equality condition on all ``columns`` of two aliased DataFrames."""
    return F.expr(
        " AND ".join(
            f"{left_alias}.`{name}` <=> {right_alias}.`{name}`" for name in columns
        )
        or "true"
    )


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none matches."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(None).cast("string"))
