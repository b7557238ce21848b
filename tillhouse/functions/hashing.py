"""Deterministic hash bucketing to distribute keys evenly."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(*columns: Column | str, bits: int) -> Column:
    """Hash ``columns`` to a deterministic bucket number in the range ``[0, 2 ** bits)``."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - bits)
