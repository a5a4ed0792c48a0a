"""Projections, filters and column rewrites."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Project a fixed list of columns."""
    return df.select(*cols)


def drop_incomplete(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop rows holding NULL in any of ``cols`` (all columns by default).

    Written as an explicit ``IS NOT NULL`` conjunction rather than ``na.drop`` so the
    predicate reaches the Parquet scan. Empty strings and ``"N/A"`` survive.
    """
    names = list(cols) if cols is not None else df.columns
    return require_non_null(df, names)


def require_non_null(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows where every named column is non-NULL."""
    cond = None
    for name in cols:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def filter_above(df: DataFrame, col: str, threshold) -> DataFrame:
    """Strict ``col > threshold``; NULL is excluded."""
    return df.where(F.col(col) > F.lit(threshold))


def phrase_terms(phrase: str) -> list[str]:
    """Split a search phrase on white space, dropping empty pieces."""
    return [t for t in phrase.split() if t]


def keyword_select(df: DataFrame, col: str, phrase: str) -> DataFrame:
    """Rows whose ``col`` contains every term of ``phrase`` as a substring, ignoring case.

    Both sides are lower-cased by Spark with Unicode rules; NULL text never matches and a
    phrase without terms matches every non-NULL value.
    """
    text = F.lower(F.col(col))
    cond = F.col(col).isNotNull()
    for term in phrase_terms(phrase):
        cond = cond & text.contains(F.lower(F.lit(term)))
    return df.where(cond)
