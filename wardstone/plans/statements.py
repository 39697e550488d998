"""Reference SQL for the jobs' results, in DuckDB's dialect.

The statements are written independently of the Spark code, without tuning for speed, so that tests
can compare the two implementations. A file may begin with include directives like ``-- with name``
or ``-- with name: other_name``. Each exposes another file as a common table expression, visible to
the including file and to later includes.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"^-- with (\w+)(?:: (\w+))?$", re.MULTILINE)


@cache
def find_sql_files() -> dict[str, Path]:
    """Return the path of every SQL file in the package, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parents[1].rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load a statement with its includes inlined. It queries views named after the input tables."""
    sql = find_sql_files()[name].read_text(encoding="utf-8")
    ctes = [
        f"{alias} AS MATERIALIZED (\n{load_statement(source_name or alias)})"
        for alias, source_name in _INCLUDE_PATTERN.findall(sql)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n" if ctes else sql
