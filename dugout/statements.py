"""Reference SQL for the jobs' results, in the DuckDB dialect.

Each statement lives in the ``sql`` directory next to the code it describes, and reads the source
tables through views of the same names. A ``-- uses: a, b`` line declares dependencies on other
statements, which are included as CTEs.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("**/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    dependencies = []
    for line in _USES_PATTERN.findall(_load_statements()[name]):
        for dependency in line.split(", "):
            dependencies += [*_resolve_dependencies(dependency), dependency]
    return list(dict.fromkeys(dependencies))


def has_statement(name: str) -> bool:
    """Return whether the named statement exists. Models and estimates have none."""
    return name in _load_statements()


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in [*_resolve_dependencies(name), name]
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
