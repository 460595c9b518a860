"""Column expression helpers shared across operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

RANKING_DECIMALS = 6


def accepts_name(build: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate an expression builder to accept a column name as its first argument, like Spark's built-ins.

    Building a large expression takes hundreds of JVM calls, so expressions built from a column name are cached.
    """

    @lru_cache(maxsize=64)
    def build_cached(name: str, *args: Any) -> Column:
        return build(F.col(name), *args)

    @wraps(build)
    def wrapper(column: Column | str, *args: Any, **kwargs: Any) -> Column:
        if not isinstance(column, str):
            return build(column, *args, **kwargs)
        if kwargs or not all(isinstance(arg, tuple | str) for arg in args):
            return build(F.col(column), *args, **kwargs)
        return build_cached(column, *args)

    return wrapper


def prevent_filter_pushdown(value: Column | str) -> Column:
    """Wrap an expensive expression in a ``select`` so downstream filters reuse its result.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot do that with the output of a generator.
    """
    return F.explode(F.array(value))


def digest(*cols: Column | str) -> Column:
    """Hash string columns into a 128-bit key to reduce shuffle size, with negligible collision risk."""
    return F.unhex(F.md5(F.concat_ws("|", *cols)))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(
        F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value)),
        F.lit(0),
    )


def rounded_desc(total_col: str) -> Column:
    """Return a descending sort key, rounded to six decimals so floating-point summation order cannot break ties."""
    return F.round(total_col, RANKING_DECIMALS).desc()
