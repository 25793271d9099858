"""Compare a Spark result with rows of another engine as multisets."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np


def norm(value, digits: int = 5):
    """Canonical, hashable form of one value: floats rounded, lists as tuples."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (float, np.floating)):
        return round(float(value), digits)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(norm(v, digits) for v in value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def rows_of(records, columns, digits: int = 5) -> Counter:
    return Counter(tuple(norm(r[c], digits) for c in columns) for r in records)


def spark_rows(df, digits: int = 5) -> Counter:
    return rows_of([r.asDict() for r in df.collect()], df.columns, digits)


def duckdb_rows(con, sql: str, columns, digits: int = 5) -> Counter:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    recs = [dict(zip(names, row)) for row in cur.fetchall()]
    return rows_of(recs, columns, digits)


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return f"only in spark: {only_l}\nonly in reference: {only_r}"
