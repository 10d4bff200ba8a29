"""Reference SQL for queries whose result plain SQL can state, kept beside the queries.

Each ``sql/<query>.sql`` file computes the same rows as the query of that name, written
independently in DuckDB's dialect over the raw tables registered as views under their names.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
