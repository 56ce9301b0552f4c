"""Reference SQL definitions of the queries, in DuckDB's dialect, over views named after the input tables.

Each package stores its definitions in its ``sql`` directory. They favor clarity over scalability, and
the tests compare the output of the Spark jobs against them.

A file can include shared CTEs with a directive such as ``-- uses: corrected_rows as layer, refined_layer``.
If several CTEs have the same name, the first one takes precedence.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_query_definitions() -> dict[str, Path]:
    """Return the path of each SQL definition, keyed by query name."""
    return {path.stem: path for path in sorted(_PACKAGE.glob("*/sql/*.sql"))}


def load_sql_definition(name: str) -> str:
    """Load the query's definition as a single self-contained SQL statement."""
    return with_shared_ctes(list_query_definitions()[name].read_text(encoding="utf-8"))


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs listed in the statement's ``-- uses:`` directives."""
    ctes: dict[str, str] = {}
    _collect_ctes(sql, ctes)
    if not ctes:
        return sql
    cte_sql = ",\n".join(f"{alias} AS (\n{body})" for alias, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})"


def _collect_ctes(sql: str, ctes: dict[str, str]) -> None:
    for directive in _USES_PATTERN.findall(sql):
        for entry in directive.split(", "):
            cte_name, _, alias = entry.partition(" as ")
            if (alias or cte_name) not in ctes:
                body = (_PACKAGE / "sql" / f"{cte_name}.sql").read_text(
                    encoding="utf-8"
                )
                _collect_ctes(body, ctes)
                ctes[alias or cte_name] = body
