"""Reference DuckDB SQL that defines the expected query results.

Each ``.sql`` file sits next to its query's code and contains one SELECT over the input tables. It
can declare dependencies on other SQL files with a ``-- uses: first, second`` line. The tests
compare each query's output with that of its reference SQL.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a SQL file with the given name exists."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the named SQL as a self-contained query, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    ctes = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            ctes |= _load_with_dependencies(dependency)
    return ctes | {name: sql}
