"""DuckDB reference queries for validating job output against a second engine.

The queries are stored in the `sql` folders next to the jobs and favour clarity over performance.
A query can select from another by its file name. A first-line comment such as
`-- with readings = topic_readings` overrides that relation for every query that depends on it.
"""

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_RELATION_OVERRIDE_PATTERN = re.compile(r"^-- with (\w+) = (\w+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_statement(name: str) -> bool:
    return name in _load_statements()


def build_duckdb_sql(name: str) -> str:
    """Build the query `name` over the plant tables, including its transitive dependencies as CTEs."""
    statements = _load_statements()
    overrides = dict(_RELATION_OVERRIDE_PATTERN.findall(statements[name]))
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        if relation in statements and relation not in ctes:
            sql = statements[overrides.get(relation, relation)]
            for dependency in _RELATION_PATTERN.findall(sql):
                add_cte(dependency)
            ctes[relation] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
