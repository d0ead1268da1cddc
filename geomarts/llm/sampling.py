"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def about(rows: DataFrame, n: int, key: str) -> DataFrame:
    """All rows if there are at most ``n``, else about ``n``: those whose hashed key
    is below a threshold. The choice is the same in every run, and each task makes
    it alone."""
    total = rows.count()
    return rows if total <= n else rows.where(F.xxhash64(key) < int((2 * n / total - 1) * 2**63))
