"""Order-dependent scans over very long ordered streams, such as one broker partition."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def prior_max(
    df: DataFrame,
    part_cols: Iterable[str],
    order_col: str,
    value_col: str,
    out_col: str = "prior_max",
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows of the same partition key with a
    smaller ``order_col`` (NULL when there is none).

    A plain window over one broker partition would sort the whole partition in one task.
    Instead rows are cut into blocks of ``block_size`` consecutive positions: each block's
    maximum is carried forward over the (small) table of blocks, and only the rows of one
    block are ever sorted together.
    """
    parts = list(part_cols)
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(block_size)))
    block_max = blocked.groupBy(*parts, "_block").agg(F.max(value_col).alias("_bmax"))
    carry_w = Window.partitionBy(*parts).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select(*parts, "_block", F.max("_bmax").over(carry_w).alias("_carry"))
    local_w = Window.partitionBy(*parts, "_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local", F.max(value_col).over(local_w))
    joined = local.join(carry, [*parts, "_block"], "left")
    return joined.withColumn(out_col, F.greatest("_carry", "_local")).drop("_block", "_carry", "_local")
