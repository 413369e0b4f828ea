"""Reference SQL (DuckDB dialect) that restates what a query returns.

Tests run it over the same input tables, registered as views under their
names, and compare the result with the Spark query. A query's file holds
its final SELECT and may start with further definitions (``, name AS (...)``).
It is appended to files of shared definitions: ``current_records.sql`` by
default, or those a ``-- shared: <name>, <name>`` line names.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent
SHARED = "current_records"
SHARED_FILES = ("current_records", "factory_calendar_rows")
_DIRECTIVE = re.compile(r"^--\s*shared:\s*([\w, ]+?)\s*$", re.MULTILINE)


def reference_sql(name: str, folder: Path = HERE) -> str:
    """The complete statement of query ``name``."""
    body = (folder / f"{name}.sql").read_text()
    m = _DIRECTIVE.search(body)
    names = [n.strip() for n in m.group(1).split(",")] if m else [SHARED]
    shared = ",\n".join(_definitions(folder / f"{n}.sql") for n in names)
    return f"WITH {shared}\n{body}"


def _definitions(path: Path) -> str:
    """The definitions of a shared file, without its leading comment lines."""
    lines = path.read_text().rstrip().splitlines()
    while lines and lines[0].startswith("--"):
        lines.pop(0)
    return "\n".join(lines)


def available(folder: Path = HERE) -> list[str]:
    return sorted(p.stem for p in folder.glob("*.sql") if p.stem not in SHARED_FILES)
