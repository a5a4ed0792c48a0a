"""Streams that follow how each video is collected: fetch sessions, silences, and search and
chart messages fetched at about the same time.

Fetch times can be hours behind the order of arrival. All three jobs therefore keep what they
need in the lake, by video and slot of time, and take in every message however late it is; the
tables they give do not depend on the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions import utc_day, utc_instant
from reelstat.operators.spans import combined_slots, slots, spans
from reelstat.plans.messages import (
    BOTH_TOPICS,
    CHART_TOPIC,
    SEARCH_TOPIC,
    landed_topic,
    parse_messages,
    parts_stream,
    timed_engagement_rows,
    trending_stream_rows,
)
from reelstat.session import read_table, run_folder
from reelstat.sources import LakeWarehouse
from reelstat.streaming import StreamJob, StreamSettings, start_stream

MINUTE = 60_000_000
#: Fetches of a video less than half an hour apart are one session.
SESSION_GAP = 30 * MINUTE - 1
#: A video without a fetch for longer than this is silent.
SILENCE = 24 * 60 * MINUTE


def timed_messages(messages: DataFrame) -> DataFrame:
    """(video_id, fetched_at) of every message that has both."""
    timed = parse_messages(messages).select("video_id", utc_instant("fetched_at").alias("fetched_at"))
    return timed.dropna()


def _slots_stream(spark: SparkSession, tables_dir: str, folder: str | None, job: str, gap: int, available_now: bool) -> StreamJob:
    rows = timed_messages(landed_topic(spark, tables_dir, BOTH_TOPICS))
    return parts_stream(
        rows, folder or run_folder(spark, job), job,
        lambda batch: slots(batch, ["video_id"], "fetched_at", gap), lambda parts: combined_slots(parts, ["video_id"]), available_now,
    )


# --- sessions -----------------------------------------------------------------------------------

def fetch_sessions(slotted: DataFrame) -> DataFrame:
    """Per video, the times in which it was fetched at least every half an hour."""
    return spans(slotted, ["video_id"], SESSION_GAP).withColumnRenamed("events", "messages")


def start_video_fetch_sessions(spark: SparkSession, tables_dir: str, folder: str | None = None, available_now: bool = False) -> StreamJob:
    """Fetch sessions of every video, current after each micro-batch. A late message can extend a
    session or join two."""
    job = _slots_stream(spark, tables_dir, folder, "video_fetch_sessions", SESSION_GAP, available_now)
    return StreamJob(job.query, lambda: fetch_sessions(job.table()))


def run_video_fetch_sessions(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return start_video_fetch_sessions(spark, tables_dir, folder, available_now=True).table()


# --- silences -----------------------------------------------------------------------------------

def silences(slotted: DataFrame) -> DataFrame:
    """Per video, when it fell silent for more than a day and when it was next fetched. A silence
    that lasts is one once any other video was fetched more than a day after it began."""
    active = spans(slotted, ["video_id"], SILENCE)
    resumed = F.lead("started").over(Window.partitionBy("video_id").orderBy("started"))
    found = active.select("video_id", F.col("ended").alias("silent_since"), resumed.alias("resumed_at"))
    latest = slotted.agg(F.max("ended").alias("_latest"))  # one row
    over = F.unix_micros("_latest") - F.unix_micros("silent_since") > SILENCE
    return found.join(F.broadcast(latest), F.col("resumed_at").isNotNull() | over).drop("_latest")


def start_silent_videos(spark: SparkSession, tables_dir: str, folder: str | None = None, available_now: bool = False) -> StreamJob:
    """Silences of every video, current after each micro-batch: one is reported as soon as messages of
    other videos show that the day has passed, and corrected if a late message disproves it."""
    job = _slots_stream(spark, tables_dir, folder, "silent_videos", SILENCE, available_now)
    return StreamJob(job.query, lambda: silences(job.table()))


def run_silent_videos(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return start_silent_videos(spark, tables_dir, folder, available_now=True).table()


# --- search and chart messages of a video -------------------------------------------------------

PAIR_WINDOW = 60 * MINUTE
SIDE_COLUMNS = ["kind", "video_id", "fetched_at", "partition", "offset", "name", "views"]


def both_sides(search_messages: DataFrame, chart_messages: DataFrame, codes: DataFrame) -> DataFrame:
    """The records that the two warehouse streams keep, in one shape: ``name`` is the channel of a
    search record and the category of a chart record."""
    search = timed_engagement_rows(search_messages).withColumnsRenamed({"author": "name"}).withColumn("kind", F.lit("search"))
    chart = trending_stream_rows(chart_messages, codes, ["fetched_at", "partition", "offset"])
    chart = chart.withColumnsRenamed({"category": "name"}).withColumns({"kind": F.lit("chart"), "fetched_at": utc_instant("fetched_at")})
    return search.select(*SIDE_COLUMNS).unionByName(chart.select(*SIDE_COLUMNS)).dropna(subset=["video_id", "fetched_at"])


def close_pairs(search: DataFrame, chart: DataFrame) -> DataFrame:
    """Pairs of a search and a chart record of one video, fetched at most an hour apart.

    Records meet by video and hour; each chart record also looks into the hours before and after.
    So even a video with many records is spread over all its hours.
    """
    hour = F.floor(F.unix_micros("fetched_at") / F.lit(PAIR_WINDOW))
    side = lambda rows, kind, slot, name: rows.where(F.col("kind") == kind).select(
        "video_id", slot.alias("_hour"), F.col("partition").alias(f"{kind}_partition"), F.col("offset").alias(f"{kind}_offset"),
        F.col("fetched_at").alias(f"{kind}_fetched_at"), F.col("name").alias(name), F.col("views").alias(f"_{kind}_views"),
    )
    searched = side(search, "search", hour, "author")
    charted = side(chart, "chart", F.explode(F.array(hour - 1, hour, hour + 1)), "category")
    apart = F.abs(F.unix_micros("search_fetched_at") - F.unix_micros("chart_fetched_at"))
    pairs = searched.join(charted, ["video_id", "_hour"]).where(apart <= PAIR_WINDOW)
    return pairs.select(
        "video_id", "search_partition", "search_offset", "chart_partition", "chart_offset", "search_fetched_at", "chart_fetched_at",
        "author", "category", (F.col("_chart_views").cast("bigint") - F.col("_search_views")).alias("views_difference"),
    )


def _pair_up(warehouse: LakeWarehouse, records: str, pairs: str):
    """Stores each micro-batch by month and joins it with itself and with what earlier batches hold of
    the time around it. Every pair is thus written once, by the batch that completes it."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn("month", F.trunc(utc_day("fetched_at"), "month"))
        warehouse.append_batch(dated, records, batch_id, ["month"])
        new = warehouse.read_batch(dated, records, batch_id)
        around = new.agg(
            F.min("fetched_at") - F.expr("INTERVAL 1 HOUR"), F.max("fetched_at") + F.expr("INTERVAL 1 HOUR"), F.add_months(F.min("month"), -1), F.add_months(F.max("month"), 1)
        ).first()
        earlier = warehouse.other_batches(batch, records, batch_id, dated.schema, before=True)
        earlier = earlier.where(F.col("month").between(*map(F.lit, around[2:])) & F.col("fetched_at").between(*map(F.lit, around[:2])))
        found = close_pairs(new, new.unionByName(earlier)).unionByName(close_pairs(earlier, new))
        warehouse.append_batch(found, pairs, batch_id)

    return sink


def start_search_chart_pairs(spark: SparkSession, tables_dir: str, folder: str | None = None, available_now: bool = False) -> StreamJob:
    """Pairs of search and chart messages of a video fetched within an hour, as either arrives."""
    codes = read_table(spark, tables_dir, "category_codes")
    rows = both_sides(landed_topic(spark, tables_dir, [SEARCH_TOPIC]), landed_topic(spark, tables_dir, [CHART_TOPIC]), codes)
    folder = folder or run_folder(spark, "search_chart_pairs")
    warehouse = LakeWarehouse(f"{folder}/warehouse")
    settings = StreamSettings(f"{folder}/checkpoints/search_chart_pairs", available_now)
    query = start_stream(rows, settings, batch_fn=_pair_up(warehouse, "records_by_month", "search_chart_pairs"))
    none = spark.createDataFrame([], rows.schema)
    return StreamJob(query, lambda: warehouse.read(spark, "search_chart_pairs", close_pairs(none, none).schema))


def run_search_chart_pairs(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return start_search_chart_pairs(spark, tables_dir, folder, available_now=True).table()
