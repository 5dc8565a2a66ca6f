"""Reference SQL definitions of the jobs, in the DuckDB dialect.

Each ``<name>.sql`` is stored next to the code it describes and favours clarity over speed; tests validate the
Spark jobs against it. A file declares its dependencies with a ``-- uses: a, b`` line. An ``-- inline: a`` line
is replaced by the full definition of ``a``, whose table names then resolve in the scope where it is inlined.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INLINE_PATTERN = re.compile(r"^-- inline: (\w+)$", re.MULTILINE)


def build_definition_sql(name: str) -> str:
    """Return the named definition as a single SQL statement over the input tables."""
    return with_dependencies(_read_definition(name))


def with_dependencies(statement: str) -> str:
    """Return ``statement`` with its transitive dependencies prepended as common table expressions."""
    dependencies = _resolve_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            sql = _read_definition(name)
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies


def _read_definition(name: str) -> str:
    for path in _PACKAGE_DIR.glob(f"*/{name}.sql"):
        return _INLINE_PATTERN.sub(
            lambda match: build_definition_sql(match[1]),
            path.read_text(encoding="utf-8"),
        )
    raise KeyError(f"No SQL definition is called {name!r}.")
