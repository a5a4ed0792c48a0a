"""Exact and approximate quantiles that scale to skewed groups.

Spark's exact ``percentile`` aggregates keep one counter per distinct value of a group in a
single task, which does not survive a group holding a third of a 100 TB table. The exact
quantile here instead

1. collapses equal values with a map-side ``count`` (years collapse to a few hundred rows),
2. range-partitions the distinct ``(group, value)`` pairs, so a hot group is split over many
   tasks, and pins that layout by writing it once to the shared folder,
3. adds the per-partition counts of earlier partitions (a frame of at most
   ``partitions + groups`` rows) to a running count inside each partition,
4. keeps the one pair per group whose running count first reaches ``ceil(q * n)``.

No task ever holds more than one range partition, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.session import run_folder

DEFAULT_ACCURACY = 10_000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, "inner")
    return joined.drop(*[f"_r_{k}" for k in keys])


def lower_quantile(
    df: DataFrame,
    value_col: str,
    q: float,
    group_cols: Iterable[str] = (),
    *,
    partitions: int | None = None,
    value_alias: str = "value",
    count_alias: str = "n",
) -> DataFrame:
    """Per group, the smallest value ``v`` such that at least ``q * n`` of the group's
    non-NULL values are at most ``v`` (for q = 0.5 the lower middle value), and ``n``.

    Groups compare NULL equal to NULL. Groups without a non-NULL value give no row.
    """
    spark = df.sparkSession
    groups = list(group_cols)
    values = df.where(F.col(value_col).isNotNull())
    counts = values.groupBy(*groups, value_col).agg(F.count(F.lit(1)).alias("_c"))
    nparts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once to the shared folder: the partition ids are then fixed for both uses
    # below, and the lineage is cut, so a lost executor never re-samples the ranges.
    ranged_path = run_folder(spark, "exact_quantile")
    (
        counts.repartitionByRange(nparts, *groups, value_col)
        .withColumn("_part", F.spark_partition_id())
        .write.parquet(ranged_path)
    )
    ranged = spark.read.parquet(ranged_path)

    part_totals = ranged.groupBy("_part", *groups).agg(F.sum("_c").alias("_pc"))
    by_group = Window.partitionBy(*groups) if groups else Window.partitionBy()
    earlier = by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_totals.select(
        "_part",
        *groups,
        F.coalesce(F.sum("_pc").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_pc").over(by_group).alias("_n"),
    )

    running = Window.partitionBy("_part", *groups).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_run", F.sum("_c").over(running))
    joined = _null_safe_join(local, offsets, ["_part", *groups])
    target = F.greatest(F.ceil(F.lit(float(q)) * F.col("_n")), F.lit(1))
    reached = F.col("_before") + F.col("_run")
    hit = joined.where((reached >= target) & (reached - F.col("_c") < target))
    return hit.select(*groups, F.col(value_col).alias(value_alias), F.col("_n").alias(count_alias))


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    qs: Sequence[float],
    group_cols: Iterable[str] = (),
    *,
    accuracy: int = DEFAULT_ACCURACY,
    names: Sequence[str] | None = None,
    count_alias: str = "n",
) -> DataFrame:
    """Per group, approximate quantiles (rank error at most ``1 / accuracy`` of n) and the
    exact count. Each value is taken from the data. The sketch is bounded by ``accuracy``,
    merges map-side, and so suits groups of any size."""
    names = list(names or [f"q{int(q * 100)}" for q in qs])
    groups = list(group_cols)
    values = df.where(F.col(value_col).isNotNull())
    agg = values.groupBy(*groups).agg(
        F.count(F.lit(1)).alias(count_alias),
        F.percentile_approx(value_col, list(qs), accuracy).alias("_qs"),
    )
    return agg.select(*groups, count_alias, *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])
