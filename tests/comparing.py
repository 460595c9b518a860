"""Comparing results as bags of rows, with a tolerance for the order of floating-point addition."""

from __future__ import annotations

import csv
import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame

from inventally.queries.sql import build_statement

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


class ShuffleSize(NamedTuple):
    """What a shuffle moves, before compression, and by which keys."""

    n_rows: int
    n_bytes: int
    keys: str


def rows(table: DataFrame | Iterable) -> list[tuple]:
    """The rows as tuples in a fixed order."""

    def order(row: tuple) -> tuple:
        exact = [
            (value is None, "" if value is None else str(value))
            for value in row
            if not isinstance(value, float)
        ]
        return exact, [
            float(f"{value:.9g}") for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, table.collect() if isinstance(table, DataFrame) else table),
        key=order,
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Fail unless both sides hold the same rows, equally often."""
    actual, expected = rows(actual), rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-memory connection with a view for each Parquet table in a folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    """Fail unless a result has the columns, types and rows that DuckDB gives for ``sql``."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        types = [
            _DUCKDB_TYPES.get(str(kind), str(kind).lower()) for kind in expected.types
        ]
        columns = list(zip(expected.columns, types))
        assert actual.dtypes == columns, f"got {actual.dtypes}, expected {columns}"
        assert_same_rows(actual, expected.fetchall())


def fetch_sql_rows(
    folder: str, name: str, columns: str = "*", clauses: str = ""
) -> list[tuple]:
    """Rows selected from the result of one of the library's DuckDB statements."""
    with connect_duckdb(folder) as connection:
        return connection.sql(
            f"SELECT {columns} FROM ({build_statement(name)}) {clauses}"
        ).fetchall()


def read_csv_rows(folder: str | Path) -> list[list[str]]:
    """A CSV output as Python reads it: the header, then the rows of all part files in order."""
    parts = []
    for path in sorted(Path(folder).glob("part-*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            parts.append(list(csv.reader(file)))
    return [parts[0][0], *(line for part in parts for line in part[1:])]


def get_physical_plan(table: DataFrame) -> str:
    """The text of a table's physical plan."""
    with redirect_stdout(io.StringIO()) as text:
        table.explain("formatted")
    return text.getvalue()


def count_scanned_rows(table: DataFrame) -> int:
    """How many rows come out of the files when a plain, filtered scan is run."""
    table.collect()
    scan = table._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def measure_shuffle_sizes(table: DataFrame) -> list[ShuffleSize]:
    """Run a table's plan, and give the size of each of its shuffles."""
    table.collect()
    sizes = []
    nodes = [table._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            moved = (
                node.metrics().apply(name).value()
                for name in ("shuffleRecordsWritten", "dataSize")
            )
            sizes.append(ShuffleSize(*moved, node.outputPartitioning().toString()))
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return sizes


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
