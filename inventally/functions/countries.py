"""Country code expressions. Codes are compared without normalization unless stated otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from inventally.definitions import REPORT_BLOCS, REST_OF_WORLD, Bloc
from inventally.functions.general import accepts_name


@accepts_name
def is_country_code(code: Column) -> Column:
    """Return whether a string is exactly two uppercase letters (A-Z); false for null."""
    return code.isNotNull() & code.rlike(r"^[A-Z]{2}\z")


@accepts_name
def unify_britain(code: Column) -> Column:
    """Normalize UK to GB so the two codes are not counted as separate countries."""
    return F.when(code == "UK", "GB").otherwise(code)


@accepts_name
def bloc_of(code: Column, blocs: Sequence[Bloc] = REPORT_BLOCS) -> Column:
    """Return the label of the first bloc containing the country, defaulting to Rest of World."""
    return F.coalesce(
        *(F.when(code.isin(*bloc.countries), bloc.label) for bloc in blocs),
        F.lit(REST_OF_WORLD.label),
    )
