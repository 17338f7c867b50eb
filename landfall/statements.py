"""DuckDB reference statements that define each query's expected result independently of Spark.

Each ``.sql`` file contains one SELECT over the raw tables. A ``-- uses: a, b`` line declares
dependencies, exposing the results of ``a.sql`` and ``b.sql`` as tables with those names.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str, *extra_dirs: Path) -> str:
    """Return ``<name>.sql`` as a self-contained statement, with its dependencies inlined as CTEs."""
    files = {
        path.stem: path
        for root in (_PACKAGE_DIR, *extra_dirs)
        for path in root.rglob("*.sql")
    }
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(body):
            for dependency in line.split(", "):
                add_cte(dependency)
        cte_bodies.setdefault(cte_name, body)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
