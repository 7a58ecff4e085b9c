"""Load the reference SQL that defines each query's result independently of the Spark code.

The files live in a `sql` directory next to the query's module. They target DuckDB,
use the model's table names, and serve as documentation and as a cross-check.
A file can reference another file's result as a table with a directive such as
`-- uses: plans.lines/line_entries`.
"""

from __future__ import annotations

import re
from importlib import resources

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: ([\w.]+)/(\w+)$", re.MULTILINE)


def _text(package: str, name: str) -> str:
    return (resources.files(f"wayline.{package}") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def portable_sql(package: str, name: str) -> str:
    """Return the SQL for query `name` in a package such as `plans.rides`, with dependencies inlined as CTEs."""
    dependencies: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> str:
        for dep_package, dep_name in _USES_DIRECTIVE_PATTERN.findall(sql):
            if dep_name not in dependencies:
                dependencies[dep_name] = resolve_dependencies(
                    _text(dep_package, dep_name)
                )
        return sql

    query = resolve_dependencies(_text(package, name))
    if not dependencies:
        return query
    ctes = ",\n".join(
        f"{dep_name} AS MATERIALIZED (\n{sql})"
        for dep_name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
