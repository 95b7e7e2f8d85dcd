"""Reference SQL definitions of the tables and reports, used to validate results with DuckDB.

Each package stores its definitions in its ``sql`` directory. They favour clarity over performance
and share no logic with the Spark code. A file declares its dependencies in a ``-- needs:`` line,
and ``$name`` includes another file as a subquery.
"""

import re
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"\$([a-z_]+)")


def _read_sql(name: str) -> str:
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if not paths:
        raise LookupError(f"{name} has no SQL definition")
    return paths[0].read_text(encoding="utf-8")


def _expand_includes(sql: str) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{_expand_includes(_read_sql(match[1]))})", sql
    )


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return a statement's transitive dependencies in topological order, mapping name to SQL."""
    dependencies: dict[str, str] = {}
    for line in _DEPENDENCY_PATTERN.findall(sql):
        for name in line.split(", "):
            query = _read_sql(name)
            dependencies |= _resolve_dependencies(query) | {name: query}
    return dependencies


def build_standalone_sql(sql: str) -> str:
    """Expand includes and add dependencies as CTEs so that the statement reads only input tables."""
    ctes = [
        f"{name} AS (\n{_expand_includes(query)})"
        for name, query in _resolve_dependencies(sql).items()
    ]
    if not ctes:
        return _expand_includes(sql)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{_expand_includes(sql)})"


def get_definition_sql(name: str) -> str:
    """Return the named definition as a standalone query over the input tables."""
    return build_standalone_sql(_read_sql(name))
