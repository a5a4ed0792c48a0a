"""Flatten raw API responses into flat records.

The collectors of the video and social APIs reshape one response at a time; here the same
reshaping runs over a table (or stream) of landed responses, one row per response.
A body counts only when it is one JSON object; truncated and error bodies give no rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat import schemas
from reelstat.functions import (
    default_if_missing,
    format_wall_clock,
    parse_json,
    to_long_count,
)


def parsed_body(df: DataFrame, col: str, schema) -> DataFrame:
    """Add ``_body``: the parsed response, NULL when the text is not one JSON object."""
    return df.withColumn("_body", parse_json(col, schema))


def split_json_array(df: DataFrame, col: str = "body", member: str = "items", keep: Iterable[str] = ()) -> DataFrame:
    """One row per element of the ``member`` array, with its 0-based ``pos`` and the element
    as JSON text (``item``). Bodies without the array, or with an empty one, give no rows."""
    parsed = parsed_body(df, col, T.StructType([T.StructField(member, T.ArrayType(T.StringType()))]))
    return parsed.select(*keep, F.posexplode(F.col(f"_body.{member}")).alias("pos", "item"))


def search_hit_ids(df: DataFrame, col: str = "body", keep: Iterable[str] = ()) -> DataFrame:
    """The ``items[].id.videoId`` values of search responses; other kinds give no row."""
    parsed = parsed_body(df, col, schemas.SEARCH_BODY)
    items = parsed.select(*keep, F.explode(F.col("_body.items")).alias("_item"))
    return items.select(*keep, F.col("_item.id.videoId").alias("video_id")).where(F.col("video_id").isNotNull())


def _video_items(df: DataFrame, col: str, keep: Iterable[str]) -> DataFrame:
    parsed = parsed_body(df, col, schemas.VIDEOS_BODY)
    return parsed.select(*keep, F.explode(F.col("_body.items")).alias("_item"))


def normalize_videos(df: DataFrame, col: str = "body", keep: Iterable[str] = ()) -> DataFrame:
    """Video-detail responses to flat search-video records; counts stay text and become
    ``"N/A"`` when the statistic, or the whole statistics object, is absent or null."""
    keep = list(keep)
    items = _video_items(df, col, keep)
    return items.select(
        *keep,
        F.col("_item.id").alias("video_id"),
        F.col("_item.snippet.title").alias("title"),
        F.col("_item.snippet.channelTitle").alias("author"),
        default_if_missing(F.col("_item.statistics.viewCount"), "N/A").alias("views"),
        default_if_missing(F.col("_item.statistics.likeCount"), "N/A").alias("likes"),
        default_if_missing(F.col("_item.statistics.commentCount"), "N/A").alias("comments"),
    )


def _chart_count(field: str):
    raw = F.col(f"_item.statistics.{field}")
    return F.when(raw.isNull(), F.lit(0).cast("bigint")).otherwise(to_long_count(raw))


def normalize_trending(df: DataFrame, col: str = "body", keep: Iterable[str] = ()) -> DataFrame:
    """Chart responses to chart records; counts become 64-bit integers, 0 when absent or
    null, NULL when the text is not a whole number."""
    keep = list(keep)
    items = _video_items(df, col, keep)
    return items.select(
        *keep,
        F.col("_item.id").alias("video_id"),
        F.col("_item.snippet.title").alias("title"),
        F.col("_item.snippet.categoryId").alias("category"),
        _chart_count("viewCount").alias("views"),
        _chart_count("likeCount").alias("likes"),
        _chart_count("commentCount").alias("comments"),
        F.col("_item.snippet.publishedAt").alias("published_date"),
    )


def post_elements(df: DataFrame, col: str = "body", keep: Iterable[str] = ()) -> DataFrame:
    """One row per element of a post page's ``data`` array, as a struct ``_post``,
    with its position ``_pos``."""
    parsed = parsed_body(df, col, schemas.POSTS_BODY)
    return parsed.select(*keep, F.posexplode(F.col("_body.data")).alias("_pos", "_post"))


def normalize_posts(df: DataFrame, col: str = "body", keep: Iterable[str] = ()) -> DataFrame:
    """Post pages to flat posts: creation time as ``yyyy-MM-dd HH:mm:ss`` (same wall clock),
    text as is, like and repost counts. A page without ``data`` gives no rows."""
    keep = list(keep)
    posts = post_elements(df, col, keep)
    return posts.select(
        *keep,
        format_wall_clock(F.col("_post.created_at")).alias("created_at"),
        F.col("_post.text").alias("text"),
        F.col("_post.public_metrics.like_count").alias("likes"),
        F.col("_post.public_metrics.retweet_count").alias("retweets"),
    )
