"""Jobs over raw pages of the social post API (``post_pages``).

Each page body holds a ``data`` array of posts with ``created_at`` (ISO-8601 UTC), ``text``
and ``public_metrics``. A post repeated on later pages gives a row per page; nothing is
deduplicated unless a job says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat import schemas
from reelstat.functions import format_wall_clock
from reelstat.operators import keyword_select, ranked_top
from reelstat.operators.ingest import normalize_posts, post_elements
from reelstat.session import read_table, run_folder
from reelstat.sources import LakeWarehouse, export_snapshots, scan_json_documents

POST_COLUMNS = ["created_at", "text", "likes", "retweets"]
SNAPSHOT_PREFIX = "posts"


def flat_posts(pages: DataFrame) -> DataFrame:
    """One row per post element of every parsable page, with the page id."""
    return normalize_posts(pages, "body", keep=["page_id", "fetched_at"])


def run_post_collect(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Flatten the pages and export each page's posts as one pretty-printed JSON snapshot
    named after the fetch time; pages without posts write nothing."""
    folder = folder or run_folder(spark, "post_collect")
    posts = flat_posts(read_table(spark, tables_dir, "post_pages"))
    export_snapshots(posts, f"{folder}/snapshots", SNAPSHOT_PREFIX, "fetched_at", "page_id", POST_COLUMNS)
    return posts.select("page_id", *POST_COLUMNS)


def read_post_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read exported snapshots (pretty-printed JSON arrays) back into flat posts."""
    return scan_json_documents(spark, path, schemas.POST).select(*POST_COLUMNS)


def posts_daily_activity(posts: DataFrame) -> DataFrame:
    """Per creation day (first ten characters of created_at; NULL its own group): post rows
    and summed likes and reposts."""
    return posts.groupBy(F.substring("created_at", 1, 10).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.sum("likes").alias("likes"), F.sum("retweets").alias("retweets")
    )


def run_posts_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts_daily_activity(flat_posts(read_table(spark, tables_dir, "post_pages")))


def keyword_post_search(posts: DataFrame, phrase: str = "street food") -> DataFrame:
    """Posts whose text contains every term of ``phrase``, ignoring case."""
    return keyword_select(posts, "text", phrase).select("page_id", *POST_COLUMNS)


def run_keyword_post_search(spark: SparkSession, tables_dir: str, phrase: str = "street food") -> DataFrame:
    return keyword_post_search(flat_posts(read_table(spark, tables_dir, "post_pages")), phrase)


def top_posts(pages: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most-liked posts by id (a post's likes: its largest like count over pages;
    ties by id), ranked from 1, with the post's text."""
    elems = post_elements(pages, "body").select(
        F.col("_post.id").alias("post_id"),
        F.col("_post.public_metrics.like_count").alias("likes"),
        F.col("_post.text").alias("text"),
    ).where(F.col("post_id").isNotNull() & F.col("likes").isNotNull())
    per_post = elems.groupBy("post_id").agg(F.max("likes").alias("likes"), F.max_by("text", "likes").alias("text"))
    ranked = ranked_top(per_post, [F.desc("likes"), F.asc("post_id")], n)
    return ranked.select(F.col("rank").cast("int"), "post_id", "likes", "text")


def run_top_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_posts(read_table(spark, tables_dir, "post_pages"))


def run_post_documents_scan(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Export the post snapshots as post_collect does, then read every snapshot file back
    into flat posts (without the page id)."""
    folder = folder or run_folder(spark, "post_documents_scan")
    posts = flat_posts(read_table(spark, tables_dir, "post_pages"))
    export_snapshots(posts, f"{folder}/snapshots", SNAPSHOT_PREFIX, "fetched_at", "page_id", POST_COLUMNS)
    return read_post_snapshots(spark, f"{folder}/snapshots")


def latest_posts(pages: DataFrame) -> DataFrame:
    """One row per post id, as on the last page that holds it (by fetch time, page id and position
    on the page), with the first and last time it was seen and the number of its pages."""
    metrics = F.col("_post.public_metrics")
    found = post_elements(pages, "body", keep=["page_id", "fetched_at"]).select(
        F.col("_post.id").alias("post_id"),
        "fetched_at", "page_id", "_pos",
        format_wall_clock(F.col("_post.created_at")).alias("created_at"),
        F.col("_post.text").alias("text"),
        metrics["like_count"].alias("likes"),
        metrics["retweet_count"].alias("retweets"),
    ).where("post_id IS NOT NULL")
    last = F.max(F.struct("fetched_at", "page_id", "_pos", *POST_COLUMNS)).alias("last")
    per_page = found.groupBy("post_id", "page_id").agg(last)
    return per_page.groupBy("post_id").agg(
        F.max("last").alias("last"), F.min("last.fetched_at").alias("first_seen"), F.count("*").alias("pages")
    ).select("post_id", *[f"last.{c}" for c in ("created_at", "text", "likes", "retweets")], "first_seen", F.col("last.fetched_at").alias("last_seen"), "pages")


def run_post_warehouse_load(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Latest posts loaded into warehouse table ``posts`` (replaced)."""
    warehouse = warehouse or LakeWarehouse(f"{run_folder(spark, 'post_warehouse_load')}/warehouse")
    warehouse.overwrite(latest_posts(read_table(spark, tables_dir, "post_pages")), "posts")
    return warehouse.read(spark, "posts")
