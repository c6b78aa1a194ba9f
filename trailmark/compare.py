"""Row-set comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, int):
        return float(f"{float(v):.{digits}g}") if abs(v) > 2**53 else v
    if isinstance(v, _dt.datetime):
        return v.isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, str):
        return float(f"{float(v):.{digits}g}")
    return v


def normalize(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(left_rows, right_rows, digits: int = 9, show: int = 5) -> str:
    """'' when the two row multisets agree (numbers to ``digits`` significant digits)."""
    a, b = normalize(left_rows, digits), normalize(right_rows, digits)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (f"{sum(only_a.values())} rows only left, {sum(only_b.values())} rows only right\n"
            f"left: {list(only_a)[:show]}\nright: {list(only_b)[:show]}")
