"""Joins in which a missing key matches a missing key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: str | list[str], how: str = "inner") -> DataFrame:
    """``left.join(right, keys, how)`` with null equal to null, so that rows without a symbol keep their state."""
    keys = [keys] if isinstance(keys, str) else keys
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(renamed, on, how).drop(*(f"_right_{k}" for k in keys))
