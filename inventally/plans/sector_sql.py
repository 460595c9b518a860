"""Spark SQL files for the built-in sectors, used as templates for custom sector definitions."""

from __future__ import annotations

from collections.abc import Mapping
from importlib.resources import files

from pyspark.sql import SparkSession

from inventally.operators.sectors import TECHNOLOGY_SECTORS
from inventally.plans.settings import ConfigError
from inventally.sources.storage import qualify_path, write_text


def sector_sql(sector: str) -> str:
    """Return the SQL that selects a built-in sector's full extract."""
    if sector not in TECHNOLOGY_SECTORS:
        raise ConfigError(
            f"Only {' and '.join(TECHNOLOGY_SECTORS)} are shipped as SQL, not '{sector}'"
        )
    return (files("inventally") / "sectors" / f"{sector}.sql").read_text(
        encoding="utf-8"
    )


def copy_sector_sql(
    spark: SparkSession, sector: str, path: str, edits: Mapping[str, str] | None = None
) -> str:
    """Copy a built-in sector's SQL file to ``path``, and return the qualified path to use as a run's query.

    ``edits`` maps substrings to replacements. Each must occur exactly once, so that no edit is silently skipped.
    """
    sql = sector_sql(sector)
    for substring, replacement in (edits or {}).items():
        if sql.count(substring) != 1:
            raise ConfigError(
                f"The file of {sector} has '{substring}' {sql.count(substring)} times instead of once"
            )
        sql = sql.replace(substring, replacement)
    write_text(spark, path, sql)
    return qualify_path(spark, path)
