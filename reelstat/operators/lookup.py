"""Lookups with join semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup table is broadcast only when it has at most this many rows.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it is proven to hold at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; a larger table is left to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def label_codes(
    df: DataFrame,
    col: str,
    codes: DataFrame,
    *,
    code_col: str = "code",
    label_col: str = "label",
    out_col: str | None = None,
) -> DataFrame:
    """Replace a code by its label: a many-to-one left lookup on the exact text.

    No trimming, case folding or numeric comparison: ``"01"`` and ``"10 "`` match nothing and
    give NULL, and NULL codes give NULL. The row is always kept. ``codes`` must be unique on
    ``code_col``; it is broadcast behind a row-count check.
    """
    out_col = out_col or col
    lookup = bounded_broadcast(
        codes.select(F.col(code_col).alias("_lookup_code"), F.col(label_col).alias("_lookup_label"))
    )
    joined = df.join(lookup, df[col] == lookup["_lookup_code"], "left")
    if out_col == col:
        cols = [F.col("_lookup_label").alias(out_col) if c == col else F.col(c) for c in df.columns]
    else:
        cols = [F.col(c) for c in df.columns] + [F.col("_lookup_label").alias(out_col)]
    return joined.select(*cols)
