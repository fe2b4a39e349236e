"""Reference SQL for jobs whose result plain SQL can state.

Each ``sql/<name>.sql`` file computes, over tables registered as views
under their delivered names, what the job of the same name returns. They
are written for DuckDB and serve as independent checks of the Spark jobs.
A line ``@name`` inside a file stands for the text of ``sql/<name>.sql``.
"""

from __future__ import annotations

import os
import re

_DIR = os.path.join(os.path.dirname(__file__), "sql")


def names() -> list[str]:
    """Jobs that have reference SQL (helper fragments excluded)."""
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql") and f[:-4] not in _FRAGMENTS)


def load(name: str) -> str:
    """SQL text of ``name`` with ``@fragment`` references expanded."""
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = "\n".join(line for line in fh.read().splitlines() if not line.lstrip().startswith("--"))
    return re.sub(r"@(\w+)", lambda m: load(m.group(1)), text).strip().rstrip(";")


# Files that are building blocks of other queries, or exact values behind an estimate.
_FRAGMENTS = {"request_dates", "exact_distinct_plates_per_day"}
