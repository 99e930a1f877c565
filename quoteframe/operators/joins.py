"""Join helpers that only broadcast a side whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest key set (rows) shipped to every executor by a broadcast join.
BROADCAST_ROW_LIMIT = 200_000


def keep_keys(df: DataFrame, keys: DataFrame, on: list[str], limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``df`` whose ``on`` values occur in ``keys``.

    The distinct keys are counted first; under ``limit`` rows they are
    broadcast, so ``df`` is filtered where it is read without a shuffle.
    Above it, the semi-join shuffles both sides as usual.
    """
    distinct = keys.select(*on).distinct()
    if distinct.limit(limit + 1).count() <= limit:
        return df.join(F.broadcast(distinct), on, "left_semi").select(*df.columns)
    return df.join(distinct, on, "left_semi").select(*df.columns)


def drop_keys(df: DataFrame, keys: DataFrame, on: list[str], limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``df`` whose ``on`` values do not occur in ``keys`` (same size check)."""
    distinct = keys.select(*on).distinct()
    if distinct.limit(limit + 1).count() <= limit:
        return df.join(F.broadcast(distinct), on, "left_anti").select(*df.columns)
    return df.join(distinct, on, "left_anti").select(*df.columns)
