"""URL filtering with lists that change over time.

Dated list entries become validity intervals, and every capture is judged by the entries that were
active when it was fetched: a domain listed in May does not block a page fetched in March.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list_name, entry, valid_from, valid_to) from dated changes (list_name, entry, action,
    listed_at).

    An ``add`` holds until the entry's next change on that list, without one for good
    (``valid_to`` NULL). Of changes at the same time a ``remove`` wins. Entries are domains, which
    cover their subdomains, or a host with a path, which covers everything below it; case, scheme,
    ``*.`` and closing slashes don't matter. Rows without entry or date are ignored.
    """
    cleaned = F.regexp_replace(F.lower(F.trim("entry")), r"^([a-z][a-z0-9+.-]*://)?(\*\.)?|/+$", "")
    changes = (
        entries.select("list_name", cleaned.alias("entry"), (F.col("action") == "remove").alias("removed"), "listed_at")
        .where("entry <> '' AND listed_at IS NOT NULL AND removed IS NOT NULL")
        .groupBy("list_name", "entry", "listed_at")
        .agg(F.max("removed").alias("removed"))
    )
    until = F.lead("listed_at").over(Window.partitionBy("list_name", "entry").orderBy("listed_at"))
    return changes.withColumn("valid_to", until).where("NOT removed").select("list_name", "entry", F.col("listed_at").alias("valid_from"), "valid_to")


def entries_covering(url: Column) -> Column:
    """Every entry that would cover ``url``: its host, each parent domain, and the host with each
    part of the path. Empty for NULL and for text that isn't an absolute URL."""
    address = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?([^?#]*)"
    host = F.lower(F.regexp_extract(url, address, 1))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.lower(F.regexp_extract(url, address, 2)), "/"), lambda s: s != "")
    paths = F.transform(steps, lambda s, i: F.concat_ws("/", host, F.slice(steps, F.lit(1), i + 1)))
    return F.when(F.coalesce(host, F.lit("")) != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, entries: DataFrame, *, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``lists`` (the lists that covered the URL when it was fetched, sorted),
    ``entries`` (what on them did) and ``blocked``; these replace columns of the same names.

    All rows are kept. A capture without a URL or fetch time is covered by nothing. Each pair of
    URL and time is judged once, however often it was captured.
    """
    intervals = validity_intervals(entries)
    seen = captures.select(F.col(url_col).alias("_url"), F.col(time_col).alias("_time")).dropna().distinct()
    active = (F.col("_time") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_time") < F.col("valid_to")))
    covered = (
        seen.withColumn("entry", F.explode(entries_covering(F.col("_url"))))
        .join(intervals, "entry")
        .where(active)
        .groupBy("_url", "_time")
        .agg(F.array_sort(F.collect_set("list_name")).alias("_lists"), F.array_sort(F.collect_set("entry")).alias("_entries"))
    )
    none = F.array().cast("array<string>")
    return (
        captures.join(covered, (F.col(url_col) == F.col("_url")) & (F.col(time_col) == F.col("_time")), "left")
        .withColumns({"blocked": F.col("_entries").isNotNull(), "lists": F.coalesce("_lists", none), "entries": F.coalesce("_entries", none)})
        .drop("_url", "_time", "_lists", "_entries")
    )
