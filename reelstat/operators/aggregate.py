"""Grouped aggregates and rankings.

Every aggregate here is algebraic, so Spark combines it map-side before the shuffle and a
key holding a third of all rows costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str], keep: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, with ``keep`` columns copied.

    Written as a ``max`` over a struct, which aggregates partially on each partition, rather
    than a window, which would send a hot key's rows to one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in keep if c not in order and c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])


def ranked_top(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, numbered 1..n.

    ``orderBy().limit()`` runs as a per-partition top-n followed by one merge of at most
    ``n`` rows per partition; only those few rows are numbered by the window.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
