"""Reference SQL definitions used to validate the results of the Spark queries.

Each ``NAME.sql`` in the package is one DuckDB ``SELECT`` over the input tables. It is written for
clarity rather than scale, and may reference other definitions by name. A ``{NAME}`` placeholder
inlines a definition as a subquery instead, so a local CTE can shadow one of its input tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_PLACEHOLDER = re.compile(r"\{(\w+)\}")


@cache
def _load_definitions() -> dict[str, str]:
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _find_dependencies(sql: str) -> list[str]:
    dependencies = []
    for name in _TABLE_REFERENCE.findall(sql):
        if name in _load_definitions():
            dependencies += [*_find_dependencies(_load_definitions()[name]), name]
    return list(dict.fromkeys(dependencies))


def with_dependencies(sql: str) -> str:
    """Prepend the definitions a statement depends on as CTEs and expand its placeholders."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_definitions()[name]})" for name in _find_dependencies(sql)
    )
    sql = _PLACEHOLDER.sub(lambda match: f"({get_definition_sql(match[1])})", sql)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def get_definition_sql(name: str) -> str:
    """Return executable SQL for the named definition."""
    return with_dependencies(_load_definitions()[name])
