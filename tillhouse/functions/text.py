"""Normalisation of manually entered codes and contact details."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_lower_ascii(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters. Non-ASCII letters keep their case."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def normalise_email(email: Column | str) -> Column:
    """Normalise an email address for comparison, returning null if it is blank."""
    return F.nullif(trim_lower_ascii(email), F.lit(""))


def normalise_phone(phone: Column | str) -> Column:
    """Return the digits of a phone number, or null if it has no digits or is an all-zero placeholder."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(digits.rlike("[1-9]"), digits)
