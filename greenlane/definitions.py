"""Reference SQL definitions, in the DuckDB dialect, that the queries are tested against.

Each is stored in the ``sql`` directory next to its query's code and is written for clarity
rather than performance. ``{{name}}`` includes another definition as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def find_definition_files() -> dict[str, Path]:
    """Return a mapping from definition name to SQL file path."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_sql_definition(name: str) -> str:
    """Load a definition as a self-contained SQL statement, expanding includes recursively."""
    sql = find_definition_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{load_sql_definition(match[1])})", sql)
