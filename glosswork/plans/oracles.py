"""Reference SQL of the jobs, as independent checks of their results.

Each ``sql/<name>.sql`` file states what one query returns, in plain SQL
over the input tables registered as views under their table names. Some
files read shared steps (``clean_records``, ``valid_frames``,
``frame_resample``) that are themselves SQL files; :func:`reference_sql`
inlines them as common table expressions so each statement is complete.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Shared steps and what each SQL file reads of them, in dependency order.
SHARED_STEPS = ("clean_records", "valid_frames", "frame_resample")
STEP_NEEDS = {
    "frame_resample": ("valid_frames",),
}


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def _needs(name: str, text: str) -> list[str]:
    found: list[str] = []
    for step in SHARED_STEPS:
        if step != name and step in text:
            for dep in STEP_NEEDS.get(step, ()):
                if dep not in found:
                    found.append(dep)
            if step not in found:
                found.append(step)
    return [s for s in SHARED_STEPS if s in found]


def reference_sql(name: str) -> str:
    """Complete SQL of query ``name`` over the input tables."""
    body = _read(name)
    steps = _needs(name, body)
    if not steps:
        return body
    ctes = ",\n".join(f"{s} AS (\n{_read(s)}\n)" for s in steps)
    return f"WITH {ctes},\n_result AS (\n{body}\n)\nSELECT * FROM _result"


def reference_queries() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
    return [n for n in names if n not in ("clean_records", "valid_frames")]
