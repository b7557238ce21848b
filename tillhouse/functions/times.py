"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. ``F.lit`` would interpret ``value`` in the local time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def interval(value: timedelta) -> Column:
    return F.expr(f"INTERVAL {value // timedelta(microseconds=1)} MICROSECONDS")


def truncate_to_month(column: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(F.to_date(column), "month")


def floor_seconds(duration: Column) -> Column:
    """Round an interval down to whole seconds. A plain cast would truncate negative durations towards zero."""
    return F.floor(duration.cast("decimal(18,6)")).cast("bigint")
