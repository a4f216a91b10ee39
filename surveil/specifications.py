"""Reference implementations of the jobs, written as DuckDB SQL over the input tables.

Each statement is a ``.sql`` file next to its job. It can select from other statements by declaring them as
dependencies in a ``-- uses:`` line. The tests compare each job's output with its reference query.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by file stem."""
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(statements()[name])
        for dep in line.split(", ")
    ]
    return [
        *(upstream for dep in direct_deps for upstream in _resolve_dependencies(dep)),
        name,
    ]


def build_specification_query(name: str) -> str:
    """Build a single query for the named statement, with its transitive dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{statements()[cte_name]})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
