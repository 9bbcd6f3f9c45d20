"""Reference SQL of the reports, for DuckDB over the raw tables.

Each report that can be stated in plain SQL has a ``sql/<report>.sql`` file
written in the straightforward form (the OR join, the date-dimension join,
two scans for the date dimension, a full outer join of inflow and outflow) so
that comparing it with the DataFrame plan checks the rewrites.  Files that
continue the common ``WITH`` list begin with a comma; a file marked
``-- standalone`` is a complete query.

Every query runs after ``star_prefix.sql`` (staging, star schema, valid trips)
and ``analytics_prefix.sql`` (the analytics tables as ``a_*`` expressions,
whose bodies are the analytics tables' own files, spliced in at ``@name@``;
a report file may splice another report the same way).
The raw tables are expected as views named ``cycle_hire_raw``,
``cycle_stations_raw``, ``cycle_hire_feed`` and ``quality_checks``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
PREFIXES = ("star_prefix", "analytics_prefix")


@lru_cache(maxsize=None)
def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def _as_subquery(name: str) -> str:
    body = _read(name)
    return "WITH " + body[1:].lstrip() if body.startswith(",") else body


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in PREFIXES)


def reference_sql(name: str) -> str:
    """Complete DuckDB query text of report ``name``.

    A file whose first line is ``-- standalone`` is complete on its own.
    """
    if _read(name).startswith("-- standalone"):
        return _read(name) + "\n"
    analytics = _spliced(_read("analytics_prefix"))
    return "\n".join([_read("star_prefix"), analytics, _spliced(_read(name))]) + "\n"


def _spliced(text: str) -> str:
    """``text`` with every ``@name@`` replaced by report ``name`` as a subquery."""
    return re.sub(r"@(\w+)@", lambda m: _as_subquery(m.group(1)), text)
