"""Parsing of the feed's text fields into typed columns, all JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional minus, digits, optional fraction.  \z anchors the
# very end so a trailing newline does not slip through.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
# A calendar date yyyy-mm-dd, optionally followed by 'T' and a time of day.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?\z"
# The written form of a date the staging regex check expects.
ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def parse_amount(text: Column) -> Column:
    """Double of a decimal text; 'NaN' gives NaN; anything else (n/a, 1,234, '') gives NULL."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double")).when(text == F.lit("NaN"), F.lit(float("nan")))


def parse_date(text: Column) -> Column:
    """Date of a yyyy-mm-dd[Thh:mm[:ss[.f]]] text when it is a real calendar day, else NULL."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def flag_exact(text: Column, marker: str = "X") -> Column:
    """1 when the text is exactly the marker, else 0 (NULL gives 0)."""
    return F.when(text == F.lit(marker), F.lit(1)).otherwise(F.lit(0))


def flag_positive(amount: Column) -> Column:
    """1 when the amount is above zero, else 0."""
    return F.when(amount > 0, F.lit(1)).otherwise(F.lit(0))


def is_valid_number(c: Column) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def period_text(d: Column) -> Column:
    """A date written as 'yyyy-MM-dd 00:00:00', the form period bounds are reported in."""
    return F.date_format(d, "yyyy-MM-dd HH:mm:ss")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
