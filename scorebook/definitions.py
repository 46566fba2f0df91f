"""Reference SQL definitions of job outputs.

A `.sql` file next to a job defines its expected result as a straightforward DuckDB query over
views named after the input tables. Tests validate each job against its definition. A file can
declare dependencies on other definitions in a `-- uses:` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_sql_definition(name: str) -> bool:
    """Return whether the named job has a SQL definition."""
    return name in _read_sql_files()


def build_sql_definition(name: str) -> str:
    """Build a self-contained query with all dependencies inlined as common table expressions."""
    ctes: dict[str, str] = {}

    def visit(cte_name: str) -> None:
        for line in _USES_PATTERN.findall(_read_sql_files()[cte_name]):
            for dependency in line.split(", "):
                visit(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{_read_sql_files()[cte_name]})")

    visit(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
