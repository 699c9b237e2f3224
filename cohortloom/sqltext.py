"""Reference SQL statements for validating job output with DuckDB.

Each `.sql` file is stored next to the code it describes. A `-- uses: a, b` line declares its
dependencies, which are prepended as common table expressions (CTEs).
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_texts())


def load_statement(name: str) -> str:
    """Build the query `name` with its dependencies as CTEs. Source tables are named after the extracts."""
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = [
            dep for line in _USES.findall(_texts()[current]) for dep in line.split(", ")
        ]
        pending.extend(dep for dep in dependencies[current] if dep not in dependencies)
    ctes = (
        f"{cte_name} AS (\n{_texts()[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
