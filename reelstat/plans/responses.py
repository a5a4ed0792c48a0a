"""Jobs over raw responses of the video API (``api_responses``).

A fetch (``fetch_id``) groups a ``search`` response with the ``videos`` response that holds
the details of its hits; ``chart`` responses hold one regional most-popular chart. Bodies
may be error objects, truncated or pretty-printed; only bodies that are one JSON object
count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat import schemas
from reelstat.functions import is_json_object
from reelstat.operators.ingest import normalize_trending, normalize_videos, search_hit_ids, split_json_array
from reelstat.plans.videos import RECORD_COLUMNS
from reelstat.session import read_table, run_folder
from reelstat.sources import land_raw, publish_records, scan_json, write_topic

CHART_COLUMNS = ["video_id", "title", "category", "views", "likes", "comments", "published_date"]


def _endpoint(responses: DataFrame, name: str) -> DataFrame:
    return responses.where(F.col("endpoint") == name)


def response_items(responses: DataFrame) -> DataFrame:
    """One row per element of each response's ``items`` array: position and JSON text."""
    return split_json_array(responses, "body", "items", keep=["response_id"]).select(
        "response_id", F.col("pos").cast("int"), "item"
    )


def run_split_response_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_items(read_table(spark, tables_dir, "api_responses"))


def hits(responses: DataFrame) -> DataFrame:
    """Video ids returned by search responses, one row per hit."""
    return search_hit_ids(_endpoint(responses, "search"), "body", keep=["response_id", "fetch_id", "query"])


def run_search_hit_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hits(read_table(spark, tables_dir, "api_responses"))


def video_details(responses: DataFrame) -> DataFrame:
    """Every item of every parsable ``videos`` response as a flat search-video record."""
    return normalize_videos(_endpoint(responses, "videos"), "body", keep=["response_id", "fetch_id"])


def run_normalize_video_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    details = video_details(read_table(spark, tables_dir, "api_responses"))
    return details.select("response_id", *RECORD_COLUMNS)


def missing_video_details(responses: DataFrame) -> DataFrame:
    """Per fetch, hits with no detail item of that id in any ``videos`` response of the same
    fetch, with how often the id was hit."""
    hit_counts = hits(responses).groupBy("fetch_id", "video_id").agg(F.count(F.lit(1)).alias("hits"))
    detailed = video_details(responses).select("fetch_id", "video_id").where(F.col("video_id").isNotNull())
    return hit_counts.join(detailed, ["fetch_id", "video_id"], "left_anti")


def run_missing_video_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_video_details(read_table(spark, tables_dir, "api_responses"))


def search_video_records(responses: DataFrame) -> DataFrame:
    """Detail items of each fetch whose id was a hit of that fetch's search, flattened to
    search-video records (counts as text, ``"N/A"`` when absent)."""
    details = video_details(responses)
    hit_keys = hits(responses).select("fetch_id", "video_id")
    return details.join(hit_keys.distinct(), ["fetch_id", "video_id"], "left_semi").select("fetch_id", *RECORD_COLUMNS)


def run_search_video_collect(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Collect search records, land them in the raw zone as JSON and publish one message per
    record, keyed by video id, to the search topic. Returns the landed records."""
    folder = folder or run_folder(spark, "search_video_collect")
    records = search_video_records(read_table(spark, tables_dir, "api_responses"))
    land_raw(records, f"{folder}/raw/search_videos")
    landed = scan_json(spark, f"{folder}/raw/search_videos", "fetch_id bigint, " + ", ".join(f"{c} string" for c in RECORD_COLUMNS))
    write_topic(publish_records(landed, "video_id", RECORD_COLUMNS, schemas.SEARCH_TOPIC), landed_dir=f"{folder}/topics")
    return landed


def chart_records(responses: DataFrame) -> DataFrame:
    """Every item of every parsable chart response as a chart record with 64-bit counts."""
    return normalize_trending(_endpoint(responses, "chart"), "body", keep=["response_id", "region"])


def run_trending_chart_collect(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Collect chart records, land them raw as JSON and publish one message per record to the
    chart topic. Returns the landed records."""
    folder = folder or run_folder(spark, "trending_chart_collect")
    records = chart_records(read_table(spark, tables_dir, "api_responses"))
    land_raw(records, f"{folder}/raw/chart")
    landed_schema = (
        "response_id bigint, region string, video_id string, title string, category string, "
        "views bigint, likes bigint, comments bigint, published_date string"
    )
    landed = scan_json(spark, f"{folder}/raw/chart", landed_schema)
    write_topic(publish_records(landed, "video_id", CHART_COLUMNS, schemas.CHART_TOPIC), landed_dir=f"{folder}/topics")
    return landed


def _response_summary(responses: DataFrame, group: str, id_path: str, items_schema) -> DataFrame:
    """Per group: responses, unparsable bodies, parsable bodies without items, total items
    and distinct non-NULL item ids. Ids are counted on their own (group, id) aggregate and
    joined back on the group, NULL group included."""
    parsed = responses.withColumns(
        {
            "_ok": is_json_object("body"),
            "_items": F.from_json("body", items_schema).getField("items"),
        }
    )
    per_group = parsed.groupBy(group).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(~F.col("_ok")).alias("unparsable"),
        F.count_if(F.col("_ok") & F.coalesce(F.size("_items") <= 0, F.lit(True))).alias("empty"),
        F.sum(F.when(F.col("_ok"), F.greatest(F.size("_items"), F.lit(0))).otherwise(0)).cast("bigint").alias("items"),
    )
    ids = parsed.where("_ok").select(group, F.explode("_items").alias("_it")).select(group, F.col(f"_it.{id_path}").alias("_id"))
    distinct_ids = ids.where(F.col("_id").isNotNull()).groupBy(group).agg(F.count_distinct("_id").alias("distinct_videos"))
    joined = per_group.join(distinct_ids.withColumnRenamed(group, "_g"), per_group[group].eqNullSafe(F.col("_g")), "left")
    return joined.select(
        group, "responses", "unparsable", "empty", "items", F.coalesce("distinct_videos", F.lit(0)).alias("distinct_videos")
    )


def chart_region_summary(responses: DataFrame) -> DataFrame:
    """Per region: chart responses, unparsable, empty, items and distinct videos."""
    return _response_summary(_endpoint(responses, "chart"), "region", "id", schemas.VIDEOS_BODY)


def run_chart_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_region_summary(read_table(spark, tables_dir, "api_responses"))


def search_query_stats(responses: DataFrame) -> DataFrame:
    """Per search phrase (exact text): searches, failures (non-200 status or unparsable
    body), video hits and distinct hit videos."""
    searches = _endpoint(responses, "search")
    per_query = searches.groupBy("query").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if((F.col("status") != 200) | ~is_json_object("body")).alias("failed"),
    )
    hit_stats = hits(searches).groupBy("query").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("video_id").alias("distinct_videos")
    )
    joined = per_query.join(hit_stats.withColumnRenamed("query", "_q"), per_query["query"].eqNullSafe(F.col("_q")), "left")
    return joined.select(
        "query", "searches", "failed",
        F.coalesce("hits", F.lit(0)).alias("hits"), F.coalesce("distinct_videos", F.lit(0)).alias("distinct_videos"),
    )


def run_search_query_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_query_stats(read_table(spark, tables_dir, "api_responses"))


def related_videos(responses: DataFrame, most: int = 10) -> DataFrame:
    """For every video found by a search, the videos that the same responses return most often.

    ``similarity`` is the share of the responses with either video that have both. A response holds
    one page of hits, so its pairs are few.
    """
    found = hits(responses).where("video_id IS NOT NULL").select("response_id", "video_id").distinct()
    counts = found.groupBy("video_id").agg(F.count(F.lit(1)).alias("n"))
    others = found.withColumnRenamed("video_id", "related_id")
    shared = found.join(others, "response_id").where("video_id <> related_id").groupBy("video_id", "related_id").agg(F.count(F.lit(1)).alias("shared"))
    counted = shared.join(counts, "video_id").join(counts.select(F.col("video_id").alias("related_id"), F.col("n").alias("_other")), "related_id")
    scored = counted.withColumn("similarity", F.col("shared") / (F.col("n") + F.col("_other") - F.col("shared")))
    order = Window.partitionBy("video_id").orderBy(F.desc("shared"), F.desc("similarity"), "related_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("video_id", "rank", "related_id", "shared", "similarity")


def run_related_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related_videos(read_table(spark, tables_dir, "api_responses"))
