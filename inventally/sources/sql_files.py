"""User-defined sectors specified in Spark SQL files."""

from __future__ import annotations

import re
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from inventally.schemas import EXTRACT_COLUMNS, require_columns
from inventally.sources.storage import read_text

_URI = re.compile(r"[A-Za-z][\w+.-]+:/")
_TRAILING_SEMICOLON = re.compile(r";(?:\s++|--[^\n]*+)*+\Z")


def read_query(spark: SparkSession, query_file: str) -> str:
    """Read a UTF-8 SQL file from a shared storage URI or a local path on the submitting machine."""
    if _URI.match(query_file):
        return read_text(spark, query_file)
    return Path(query_file).expanduser().read_text(encoding="utf-8-sig")


def run_sql_extract(
    publications: DataFrame, query_file: str, category_column: str | None = None
) -> DataFrame:
    """Run a SQL file against ``publications`` and return the resulting extract.

    The file must contain a single query, which may also read catalog tables. Its result must include
    ``publication_number``, ``filing_date`` and, if given, ``category_column``.
    """
    spark = publications.sparkSession
    query = _TRAILING_SEMICOLON.sub("", read_query(spark, query_file))
    # The CTE binds the name without affecting the session's views, and the subquery rules out SQL commands.
    view_name = f"publications_{uuid.uuid4().hex}"
    publications.createTempView(view_name)
    try:
        extract = spark.sql(
            f"WITH publications AS (SELECT * FROM {view_name}) SELECT * FROM ({query}\n)"
        )
    finally:
        spark.catalog.dropTempView(view_name)
    required_columns = (
        [*EXTRACT_COLUMNS, category_column] if category_column else EXTRACT_COLUMNS
    )
    return require_columns(extract, required_columns, f"The result of {query_file}")
