"""Reference SQL for the reports, used as documentation and to validate results.

Each deterministic report has a ``<name>.sql`` file next to its code. The SQL targets DuckDB and
favours clarity over performance, so it is independent of the Spark implementation. A first line
such as ``-- uses: get_latest_chats`` declares dependencies on other definitions.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def has_definition(name: str) -> bool:
    """Return whether a report has reference SQL."""
    return name in _find_sql_files()


def definition(name: str) -> str:
    """Build a self-contained query for a report, over views named after the source tables."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_read_sql(dep)})" for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    header = re.match(r"-- uses: (.*)", _read_sql(name))
    deps = header[1].split(", ") if header else []
    return list(
        dict.fromkeys([*(n for dep in deps for n in _resolve_dependencies(dep)), name])
    )


def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
