"""Independent DuckDB SQL reference implementations of the queries, over views named after the tables.

The tests compare each query's result with that of its SQL statement. A statement can declare other
statements as dependencies with ``-- uses:`` on its first line, and then read them as tables.
"""

from __future__ import annotations

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def build_statement(name: str) -> str:
    """Build the full statement for ``NAME.sql``, with its transitive dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = (
                (files(__name__) / f"{cte_name}.sql")
                .read_text(encoding="utf-8")
                .strip()
            )
            if sql.startswith(_USES_DIRECTIVE):
                dependencies, sql = sql.removeprefix(_USES_DIRECTIVE).split("\n", 1)
                for dependency in dependencies.split(","):
                    add_cte(dependency.strip())
            ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
