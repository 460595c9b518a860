"""Normalize current and legacy publication numbers to the registry's patent number format.

The registry format is ``WO``, a four-digit year and a serial of six or more digits. Older publications
have a two-digit year and a five-digit serial. All publication numbers include hyphens and a kind code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from inventally.functions.general import accepts_name

MIN_KEY_LENGTH = 10
_FIVE_DIGIT_SERIAL_LENGTH = 11


@accepts_name
def expand_century(number: Column) -> Column:
    """Expand a two-digit year: ``WO-97...`` becomes ``WO-1997...`` and ``WO-02...`` becomes ``WO-2002...``."""
    prefix = F.substring(number, 1, 4)
    return (
        F.when(prefix == "WO-0", _insert_after(number, "20", after=3))
        .when(prefix.isin("WO-7", "WO-8", "WO-9"), _insert_after(number, "19", after=3))
        .otherwise(number)
    )


@accepts_name
def strip_hyphens(number: Column) -> Column:
    """Remove all hyphens."""
    return F.replace(number, F.lit("-"))


@accepts_name
def strip_kind_code(number: Column) -> Column:
    """Return the text before the first uppercase A. Other kind codes, such as ``B1``, are not stripped."""
    return F.substring_index(number, "A", 1)


@accepts_name
def pad_serial(key: Column) -> Column:
    """Zero-pad a five-digit serial to six digits."""
    return F.when(
        F.length(key) == _FIVE_DIGIT_SERIAL_LENGTH, _insert_after(key, "0", after=6)
    ).otherwise(key)


@accepts_name
def number_stem(publication_number: Column) -> Column:
    """Expand a publication number's year to four digits and strip its hyphens and kind code."""
    return strip_kind_code(strip_hyphens(expand_century(publication_number)))


@accepts_name
def complete_stem(stem: Column) -> Column:
    """Convert a ``number_stem`` result to a ``pct_nbr``, or null if the stem is too short."""
    return F.when(F.length(stem) >= MIN_KEY_LENGTH, pad_serial(stem))


@accepts_name
def patent_number(publication_number: Column) -> Column:
    """Convert a publication number to the registry join key ``pct_nbr``, or null if its stem is too short."""
    return complete_stem(number_stem(publication_number))


def _insert_after(text: Column, substring: str, after: int) -> Column:
    return F.overlay(text, F.lit(substring), after + 1, 0)
