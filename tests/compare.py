"""Compare a Spark result with rows from DuckDB, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        if a is None or b is None:
            return a is b
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    return _norm(a) == _norm(b)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v))) if isinstance(v, (float, Decimal))
                 else (1, str(_norm(v))) for v in row if not isinstance(v, (float, Decimal)))


def same_rows(spark_rows, duck_rows) -> tuple[bool, str]:
    got = [tuple(r) for r in spark_rows]
    want = [tuple(r) for r in duck_rows]
    if len(got) != len(want):
        return False, f"row counts differ: spark {len(got)}, duckdb {len(want)}"
    if Counter(tuple(map(_norm, r)) for r in got) == Counter(tuple(map(_norm, r)) for r in want):
        return True, ""
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first difference: spark {a} / duckdb {b}"
    return True, ""
