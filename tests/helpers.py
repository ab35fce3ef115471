"""Small helpers for comparing Spark results with hand-computed ones."""

import math


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
