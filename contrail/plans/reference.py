"""Reference SQL of the study's jobs, for checking results in another engine.

Each ``sql/<job>.sql`` file states one job's result in plain SQL over the raw
``flights``, ``weather``, ``airports`` and ``airlines`` tables (DuckDB
dialect).  Jobs over the model table refer to a ``model_table`` relation,
which :func:`reference_sql` supplies from ``sql/model_table.sql``.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f != "model_table.sql")


def reference_sql(name: str) -> str:
    """The job's reference SQL, with the model table inlined when the job reads it."""
    body = _read(name)
    if "model_table" in body and name != "model_table":
        return f"WITH model_table AS (\n{_read('model_table')}\n)\nSELECT * FROM (\n{body}\n)"
    return body
