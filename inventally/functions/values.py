"""Parse shares and dates from inconsistently formatted strings or numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from inventally.definitions import MISSING_TOKENS
from inventally.functions.general import accepts_name

# Matches a plain decimal number. Spark's cast would also accept "1d", "0x1p3", "NaN" and "inf".
_DECIMAL = r"^\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"


@accepts_name
def is_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return whether a string is null or exactly matches a missing-value marker."""
    return text.isNull() | text.isin(*tokens)


@accepts_name
def parse_share(text: Column) -> Column:
    """Parse a finite decimal number, allowing surrounding whitespace. Return null for anything else."""
    value = text.try_cast("double")
    return F.when(
        text.cast("string").rlike(_DECIMAL) & (F.abs(value) < float("inf")), value
    )


@accepts_name
def is_positive(share: Column) -> Column:
    """Return whether a share is positive. False for null and for NaN, which Spark orders above all other values."""
    return share.isNotNull() & (share > 0) & ~F.isnan(share)


@accepts_name
def filing_year(date: Column) -> Column:
    """Extract the year from a ``YYYYMMDD`` value, or null if it does not start with four digits.

    Month and day are not validated, so 20109999 yields 2010, while 0, 999 and negative values yield null.
    """
    prefix = _year_prefix(date)
    return F.when(prefix.rlike("^[0-9]{4}"), prefix.try_cast("int"))


@accepts_name
def unchecked_year(date: Column) -> Column:
    """Cast a date's first four characters to an integer without validation, so diagnostics expose invalid dates."""
    return _year_prefix(date).try_cast("int")


@accepts_name
def calendar_date(date: Column) -> Column:
    """Parse an eight-digit ``YYYYMMDD`` number as a date, or null if it is not a valid date."""
    digits = date.cast("string")
    iso_date = F.concat_ws(
        "-",
        F.substring(digits, 1, 4),
        F.substring(digits, 5, 2),
        F.substring(digits, 7, 2),
    )
    return F.when(date.between(10_000_000, 99_999_999), iso_date.try_cast("date"))


def _year_prefix(date: Column) -> Column:
    return F.substring(date.cast("string"), 1, 4)
