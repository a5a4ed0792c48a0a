"""Mixing a corpus to target weights with iterative proportional fitting.

Tokens are counted per cell, a combination of source, language and topic. The cell weights are
then raked: scaled to each margin's target shares in turn, until all margins fit. Documents are
sampled with their cell's calibrated weight as relative probability; with a share of tokens to keep,
cells too small for their target are kept whole instead of thinning out all others. Everything after
the first count works on the cell table, so a source with a third of all documents is one row like
any other.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstat.session import run_folder


def word_tokens(text: Column) -> Column:
    """Tokens of a text, counted as its white-space separated words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def text_form(text: Column) -> Column:
    """A coarse topic for texts that come without one: ``table`` (cells between bars), ``marks``
    (many signs), ``short`` (under 500 characters) or ``prose``."""
    chars = F.length(text)
    share = lambda kept: F.length(F.regexp_replace(text, F.lit(kept), F.lit(""))) / chars
    return (
        F.when(F.coalesce(chars, F.lit(0)) == 0, "short")
        .when(share(r"[^|]+") > 0.02, "table")
        .when(share(r"[^#$%&*!]+") > 0.05, "marks")
        .when(chars < 500, "short")
        .otherwise("prose")
    )


def tempered_targets(cells: DataFrame, margin: str, power: float, *, tokens_col: str = "tokens") -> DataFrame:
    """Targets for :func:`rake` (``margin``, share) in proportion to each category's tokens to the ``power``:
    1 keeps the mix, smaller values lift small categories."""
    sizes = cells.groupBy(margin).agg(F.sum(tokens_col).alias("_tokens")).where("_tokens > 0")
    return sizes.select(margin, F.pow("_tokens", F.lit(power)).alias("share"))


def rake(
    cells: DataFrame,
    targets: Mapping[str, DataFrame],
    *,
    tokens_col: str = "tokens",
    tolerance: float = 1e-3,
    most_rounds: int = 50,
) -> DataFrame:
    """``cells`` with a ``weight`` such that weighted tokens meet the target shares of every margin.

    ``targets`` holds (category, share) per margin column; shares need not add up to 1. Categories
    without a target get weight 0; NULL is a category. Stops when no margin is scaled by more than
    ``tolerance``, or after ``most_rounds``, with a warning, if the targets contradict each other.
    """
    spark = cells.sparkSession
    folder = run_folder(spark, "raking")
    total = cells.agg(F.sum(tokens_col)).first()[0] or 0
    current = cells.withColumn("weight", F.lit(1.0))
    fixed = {}
    for margin, target in targets.items():
        target.select(F.col(margin).alias("_category"), "share").write.parquet(f"{folder}/targets/{margin}")
        shares = spark.read.parquet(f"{folder}/targets/{margin}")
        fixed[margin] = shares, shares.agg(F.sum("share")).first()[0] or 1.0
    for step in range(most_rounds):
        current = current.withColumn("_off", F.lit(0.0))
        for margin, (shares, all_shares) in fixed.items():
            sums = current.groupBy(F.col(margin).alias("_category")).agg(F.sum(F.col(tokens_col) * F.col("weight")).alias("_sum"))
            factors = (
                sums.alias("s")
                .join(shares.alias("t"), F.col("s._category").eqNullSafe(F.col("t._category")), "left")
                .select(
                    F.col("s._category").alias("_category"),
                    F.coalesce(F.try_divide(F.col("share") / all_shares * total, "_sum"), F.lit(0.0)).alias("_factor"),
                )
            )
            current = (
                current.join(factors, F.col(margin).eqNullSafe(F.col("_category")))
                .withColumn("_off", F.greatest("_off", F.when(F.col("weight") > 0, F.abs(F.col("_factor") - 1)).otherwise(0.0)))
                .withColumn("weight", F.col("weight") * F.col("_factor"))
                .drop("_category", "_factor")
            )
        current.write.parquet(f"{folder}/round_{step}")
        written = spark.read.parquet(f"{folder}/round_{step}")
        current = written.drop("_off")
        off = written.agg(F.max("_off")).first()[0] or 0
        if off <= tolerance:
            return current
    warnings.warn(f"the targets contradict each other: after {most_rounds} rounds a category is still off by {off:.1%}", stacklevel=2)
    return current


def probability_scale(weights: DataFrame, keep: float, *, tokens_col: str = "tokens") -> float:
    """The factor c with which sampling every cell with probability min(1, c * weight) keeps the
    share ``keep`` of the tokens in cells with a weight.

    Each step solves for c with the cells known to be kept whole; c only grows, so it ends.
    """
    cells = weights.where((F.col(tokens_col) > 0) & (F.col("weight") > 0))
    scale, whole_before = 0.0, -1
    while True:
        whole = F.col("weight") * scale >= 1
        n_whole, whole_tokens, tokens, weighted = cells.agg(
            F.count_if(whole),
            F.sum(F.when(whole, F.col(tokens_col)).otherwise(0)),
            F.sum(tokens_col),
            F.sum(F.when(~whole, F.col(tokens_col) * F.col("weight"))),
        ).first()
        if n_whole == whole_before or not weighted:
            return scale or 1.0
        scale, whole_before = max(scale, (keep * tokens - whole_tokens) / weighted), n_whole


def sample_to_mix(
    documents: DataFrame,
    margins: Mapping[str, float | DataFrame],
    *,
    keep: float | None = None,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 7,
) -> DataFrame:
    """Every document with ``n_tokens``, its calibrated ``weight``, the ``probability`` with which
    it is sampled and whether it is ``kept``; these replace columns of the same names.

    ``margins`` names the columns to balance, each with its targets as for :func:`rake` or the
    power for :func:`tempered_targets`. ``keep`` is the share of tokens to keep: cells too small for
    their target are then kept whole, and the others stay in the target proportions. Without it all
    targets are met exactly, so a single tiny category can cost most of the documents. The draw
    depends on the id and ``seed`` only: it repeats exactly, whatever the partitions.
    """
    if keep is not None and not 0 < keep <= 1:
        raise ValueError("keep must be above 0 and at most 1")
    sized = documents.withColumn("n_tokens", word_tokens(F.col(text_col)) if tokens is None else tokens)
    folder = run_folder(documents.sparkSession, "mix")
    sized.groupBy(*margins).agg(F.sum("n_tokens").alias("tokens")).write.parquet(f"{folder}/cells")
    cells = documents.sparkSession.read.parquet(f"{folder}/cells")
    targets = {m: t if isinstance(t, DataFrame) else tempered_targets(cells, m, t) for m, t in margins.items()}
    weights = rake(cells, targets)
    if keep is None:
        scale = 1 / (weights.where("tokens > 0").agg(F.max("weight")).first()[0] or 1.0)
    else:
        scale = probability_scale(weights, keep)
    names = {m: f"_cell_{m}" for m in margins}
    same = reduce(lambda a, b: a & b, [F.col(m).eqNullSafe(F.col(c)) for m, c in names.items()])
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 40)) / float(1 << 40)
    return (
        sized.join(weights.select(F.col("weight").alias("_weight"), *[F.col(m).alias(c) for m, c in names.items()]), same)
        .withColumn("weight", F.col("_weight"))
        .drop("_weight", *names.values())
        .withColumn("probability", F.least(F.col("weight") * scale, F.lit(1.0)))
        .withColumn("kept", draw < F.col("probability"))
    )
