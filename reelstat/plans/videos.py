"""Jobs over landed search-video records (``video_stats``).

A record is one video as returned by one search fetch: ``video_id, title, author`` and the
three counts as text (``"N/A"`` when the statistic was hidden), plus ``fetched_at``.
Nothing is deduplicated unless a job says so: a record landed twice counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat import schemas
from reelstat.functions import (
    decimal_or_null,
    decode_utf8,
    engagement_rate,
    json_objects,
    to_count,
    to_long_count,
    utc_day,
    whole_number_text,
)
from reelstat.operators import (
    drop_incomplete,
    keep_columns,
    keyword_select,
    latest_per_key,
    ranked_top,
    require_non_null,
)
from reelstat.session import read_table, run_folder
from reelstat.sources import LakeWarehouse, land_raw, preview, publish_records, scan_json, scan_parquet, sink_parquet

CLEAN_COLUMNS = ["title", "author", "views", "likes", "comments"]
RECORD_COLUMNS = ["video_id", "title", "author", "views", "likes", "comments"]
SEARCH_TOPIC = schemas.SEARCH_TOPIC

# DuckDB spellings of the numeric text patterns used below.
_DECIMAL_RE = r"'^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$'"
_WHOLE_RE = r"'^\s*([+-]?[0-9]+)\s*$'"


def _sql_decimal(col: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, {_DECIMAL_RE}, 1), '') AS DOUBLE)"


def _sql_whole(col: str, dtype: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, {_WHOLE_RE}, 1), '') AS {dtype})"


# --- cleaning and per-author totals ------------------------------------------------------

def clean_search_videos(videos: DataFrame) -> DataFrame:
    """Keep title, author and the three text counts; drop rows with any of them NULL.
    Values are copied as they are: ``"N/A"``, ``""`` and ``"0"`` survive."""
    return drop_incomplete(keep_columns(videos, CLEAN_COLUMNS))


CLEAN_SEARCH_VIDEOS_SQL = """
SELECT title, author, views, likes, comments FROM video_stats
WHERE title IS NOT NULL AND author IS NOT NULL AND views IS NOT NULL
  AND likes IS NOT NULL AND comments IS NOT NULL
"""


def author_stats(cleaned: DataFrame) -> DataFrame:
    """Per author (exact text): sum of numeric views, mean of numeric likes, sum of numeric
    comments. Text that does not read as a decimal number is skipped, so a row with likes
    ``"N/A"`` still adds its views and comments. NULL when an author has no numeric value."""
    return cleaned.groupBy("author").agg(
        F.sum(decimal_or_null("views")).alias("total_views"),
        F.avg(decimal_or_null("likes")).alias("avg_likes"),
        F.sum(decimal_or_null("comments")).alias("total_comments"),
    )


AUTHOR_STATS_SQL = f"""
SELECT author,
       SUM({_sql_decimal('views')}) AS total_views,
       AVG({_sql_decimal('likes')}) AS avg_likes,
       SUM({_sql_decimal('comments')}) AS total_comments
FROM ({CLEAN_SEARCH_VIDEOS_SQL}) AS cleaned
GROUP BY author
"""


def run_clean_search_videos(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Read every landed record with the declared schema and replace the cleaned folder."""
    lake = lake or run_folder(spark, "clean_search_videos")
    videos = read_table(spark, tables_dir, "video_stats")
    sink_parquet(clean_search_videos(videos), f"{lake}/cleaned/search_videos")
    return scan_parquet(spark, f"{lake}/cleaned/search_videos")


def run_author_stats(
    spark: SparkSession, tables_dir: str, lake: str | None = None, warehouse=None
) -> DataFrame:
    """The staged author job: clean -> cleaned folder -> aggregate -> aggregated folder ->
    warehouse table ``processed_table_youtube`` (replaced). Rerunning gives the same table."""
    lake = lake or run_folder(spark, "author_stats")
    warehouse = warehouse or LakeWarehouse(f"{lake}/warehouse")
    cleaned = run_clean_search_videos(spark, tables_dir, lake)
    sink_parquet(author_stats(cleaned), f"{lake}/aggregated/author_stats")
    warehouse.overwrite(scan_parquet(spark, f"{lake}/aggregated/author_stats"), "processed_table_youtube")
    return warehouse.read(spark, "processed_table_youtube")


def author_stats_dedup(videos: DataFrame) -> DataFrame:
    """author_stats after keeping identical landed records (all seven columns) once."""
    return author_stats(clean_search_videos(videos.dropDuplicates()))


def run_author_stats_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_stats_dedup(read_table(spark, tables_dir, "video_stats"))


AUTHOR_STATS_DEDUP_SQL = f"""
SELECT author,
       SUM({_sql_decimal('views')}) AS total_views,
       AVG({_sql_decimal('likes')}) AS avg_likes,
       SUM({_sql_decimal('comments')}) AS total_comments
FROM (SELECT DISTINCT * FROM video_stats) AS v
WHERE title IS NOT NULL AND author IS NOT NULL AND views IS NOT NULL
  AND likes IS NOT NULL AND comments IS NOT NULL
GROUP BY author
"""


def author_leaderboard(stats: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` authors with the most total views (ties by author), ranked from 1."""
    ranked = ranked_top(
        stats.where(F.col("total_views").isNotNull()), [F.desc("total_views"), F.asc("author")], n
    )
    return ranked.select(F.col("rank").cast("int"), "author", "total_views", "avg_likes", "total_comments")


def run_author_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = clean_search_videos(read_table(spark, tables_dir, "video_stats"))
    return author_leaderboard(author_stats(cleaned))


AUTHOR_LEADERBOARD_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_views DESC, author) AS INTEGER) AS rank,
       author, total_views, avg_likes, total_comments
FROM ({AUTHOR_STATS_SQL}) AS s
WHERE total_views IS NOT NULL
ORDER BY total_views DESC, author
LIMIT 10
"""


def run_cleaned_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Up to 20 arbitrary cleaned records, untruncated."""
    return preview(clean_search_videos(read_table(spark, tables_dir, "video_stats")), n)


# --- per-video views ---------------------------------------------------------------------

def latest_video_stats(videos: DataFrame) -> DataFrame:
    """The most recently fetched record of each video (ties broken by the other columns)."""
    cols = ["video_id", "title", "author", "views", "likes", "comments", "fetched_at"]
    latest = latest_per_key(
        videos.where(F.col("video_id").isNotNull()), "video_id", ["fetched_at"], cols
    )
    return latest.select(*cols)


def run_latest_video_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_video_stats(read_table(spark, tables_dir, "video_stats"))


def daily_video_views(videos: DataFrame) -> DataFrame:
    """Per video and UTC day, the highest whole-number view count landed that day."""
    counted = videos.select(
        "video_id", utc_day("fetched_at").alias("day"), to_long_count("views").alias("views")
    ).where(F.col("video_id").isNotNull() & F.col("views").isNotNull())
    return counted.groupBy("video_id", "day").agg(
        F.max("views").alias("max_views"), F.count(F.lit(1)).alias("records")
    )


def run_daily_video_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_video_views(read_table(spark, tables_dir, "video_stats"))


DAILY_VIDEO_VIEWS_SQL = f"""
SELECT video_id, CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       MAX({_sql_whole('views', 'BIGINT')}) AS max_views, COUNT(*) AS records
FROM video_stats
WHERE video_id IS NOT NULL AND {_sql_whole('views', 'BIGINT')} IS NOT NULL
GROUP BY ALL
"""


def video_stats_quality_report(videos: DataFrame) -> DataFrame:
    """Per text column: NULLs, exact ``"N/A"`` values, counts that are not whole numbers,
    counts above the 32-bit limit, and how many rows repeat an earlier identical row.

    One pass: identical rows are first collapsed with their multiplicity (a map-side
    combined aggregate), then every figure is a weighted sum over the distinct rows.
    """
    all_cols = RECORD_COLUMNS + ["fetched_at"]
    distinct = videos.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_m"))
    w = F.col("_m")
    aggs = [F.sum(w).alias("_rows"), F.count(F.lit(1)).alias("_distinct")]
    for c in RECORD_COLUMNS:
        aggs.append(F.sum(F.when(F.col(c).isNull(), w).otherwise(0)).alias(f"{c}__nulls"))
        aggs.append(F.sum(F.when(F.col(c) == "N/A", w).otherwise(0)).alias(f"{c}__na"))
        if c in ("views", "likes", "comments"):
            digits = whole_number_text(c)
            aggs.append(
                F.sum(F.when(F.col(c).isNotNull() & digits.isNull(), w).otherwise(0)).alias(f"{c}__notcount")
            )
            aggs.append(
                F.sum(F.when(digits.rlike(r"^\+?0*[1-9][0-9]{10}") | (digits.try_cast("decimal(38,0)") > 2147483647), w).otherwise(0))
                .alias(f"{c}__over")
            )
    totals = distinct.agg(*aggs)
    rows = []
    for c in RECORD_COLUMNS:
        is_count = c in ("views", "likes", "comments")
        rows.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__nulls").cast("bigint").alias("nulls"),
                F.col(f"{c}__na").cast("bigint").alias("not_available"),
                (F.col(f"{c}__notcount") if is_count else F.lit(None)).cast("bigint").alias("not_count"),
                (F.col(f"{c}__over") if is_count else F.lit(None)).cast("bigint").alias("over_32_bit"),
                (F.col("_rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
            )
        )
    return totals.select(F.inline(F.array(*rows)))


def run_video_stats_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_stats_quality_report(read_table(spark, tables_dir, "video_stats"))


def keyword_video_search(videos: DataFrame, phrase: str = "street food") -> DataFrame:
    """Records whose title contains every term of ``phrase``, ignoring case."""
    return keyword_select(videos, "title", phrase).select("video_id", "title", "author", "fetched_at")


def run_keyword_video_search(spark: SparkSession, tables_dir: str, phrase: str = "street food") -> DataFrame:
    return keyword_video_search(read_table(spark, tables_dir, "video_stats"), phrase)


KEYWORD_VIDEO_SEARCH_SQL = """
SELECT video_id, title, author, fetched_at FROM video_stats
WHERE title IS NOT NULL AND contains(lower(title), 'street') AND contains(lower(title), 'food')
"""


# --- the engagement rules of the stream, applied to landed records -------------------------

def engagement_rows(records: DataFrame, extra: list[str] = ()) -> DataFrame:
    """The stream's engagement rules: counts become 32-bit integers (junk, fractions and
    overflow give NULL), rows with any NULL among the six fields are dropped, and
    ``engagement_rate`` = likes / views (NULL for zero views)."""
    typed = records.withColumns({c: to_count(c) for c in ("views", "likes", "comments")})
    kept = require_non_null(typed, RECORD_COLUMNS)
    return kept.select(*RECORD_COLUMNS, engagement_rate("likes", "views").alias("engagement_rate"), *extra)


def video_engagement_backfill(videos: DataFrame) -> DataFrame:
    return engagement_rows(videos, ["fetched_at"])


def run_video_engagement_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_engagement_backfill(read_table(spark, tables_dir, "video_stats"))


VIDEO_ENGAGEMENT_BACKFILL_SQL = f"""
SELECT video_id, title, author, views, likes, comments,
       CAST(likes AS DOUBLE) / NULLIF(CAST(views AS DOUBLE), 0) AS engagement_rate, fetched_at
FROM (SELECT video_id, title, author, {_sql_whole('views', 'INTEGER')} AS views,
             {_sql_whole('likes', 'INTEGER')} AS likes, {_sql_whole('comments', 'INTEGER')} AS comments,
             fetched_at
      FROM video_stats) AS t
WHERE video_id IS NOT NULL AND title IS NOT NULL AND author IS NOT NULL
  AND views IS NOT NULL AND likes IS NOT NULL AND comments IS NOT NULL
"""


# --- search and chart together -------------------------------------------------------------

def search_trending_overlap(videos: DataFrame, chart: DataFrame) -> DataFrame:
    """Videos present in both sources, with row counts, peak chart views and first sightings.

    Each side is reduced to one row per video before the join, so the join moves one row
    per video rather than every record.
    """
    search = videos.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(
        F.count(F.lit(1)).alias("search_rows"), F.min("fetched_at").alias("first_search")
    )
    charted = chart.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(
        F.count(F.lit(1)).alias("chart_rows"),
        F.max("views").alias("max_chart_views"),
        F.min("fetched_at").alias("first_chart"),
    )
    return search.join(charted, "video_id").select(
        "video_id", "search_rows", "chart_rows", "max_chart_views", "first_search", "first_chart"
    )


def run_search_trending_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_trending_overlap(read_table(spark, tables_dir, "video_stats"), read_table(spark, tables_dir, "trending_stats"))


SEARCH_TRENDING_OVERLAP_SQL = """
SELECT s.video_id, s.search_rows, c.chart_rows, c.max_chart_views, s.first_search, c.first_chart
FROM (SELECT video_id, COUNT(*) AS search_rows, MIN(fetched_at) AS first_search
      FROM video_stats WHERE video_id IS NOT NULL GROUP BY video_id) AS s
JOIN (SELECT video_id, COUNT(*) AS chart_rows, MAX(views) AS max_chart_views, MIN(fetched_at) AS first_chart
      FROM trending_stats WHERE video_id IS NOT NULL GROUP BY video_id) AS c
  ON s.video_id = c.video_id
"""


# --- landing and publishing ----------------------------------------------------------------

def land_records_by_day(videos: DataFrame, raw_dir: str) -> None:
    """Append records to the raw zone as JSON, one append per UTC fetch day, in one job.
    Earlier files are never removed, so landing a day twice keeps both copies.

    Records are range-partitioned on the day first: each task then holds a few adjacent
    days (or a slice of one large day), so a backfill over a year writes a handful of
    files per day folder instead of one per input task and day.
    """
    dated = videos.withColumn("fetch_day", utc_day("fetched_at"))
    land_raw(dated.repartitionByRange("fetch_day"), raw_dir, partition_by=["fetch_day"])


def run_land_raw_records(spark: SparkSession, tables_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Land every record and read the raw zone back with the declared schema."""
    raw_dir = raw_dir or f"{run_folder(spark, 'land_raw_records')}/raw/search_videos"
    land_records_by_day(read_table(spark, tables_dir, "video_stats"), raw_dir)
    return scan_json(spark, raw_dir, schemas.SEARCH_RECORD_TIMED).select(*RECORD_COLUMNS, "fetched_at")


def search_messages(videos: DataFrame) -> DataFrame:
    """One search-topic message per record: key is the video id's UTF-8 bytes, value a JSON
    object of the record's non-NULL text fields."""
    return publish_records(videos, "video_id", RECORD_COLUMNS, SEARCH_TOPIC)


def run_publish_video_records(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Publish every landed record to the search topic and return the messages
    (key, value as text)."""
    from reelstat.sources import write_topic

    topic_dir = topic_dir or f"{run_folder(spark, 'publish_video_records')}/topics"
    write_topic(search_messages(read_table(spark, tables_dir, "video_stats")), landed_dir=topic_dir)
    published = spark.read.parquet(topic_dir).where(F.col("topic") == SEARCH_TOPIC)
    return published.select("key", F.col("value").cast("string").alias("value"))


# --- landed and published records ---------------------------------------------------------------

def landed_published_differences(landed: DataFrame, messages: DataFrame) -> DataFrame:
    """Records whose number of copies differs between the raw zone and the topic, with both numbers.

    Records are equal if all seven fields are, NULL equal to NULL. Both sides are added up in one
    pass, so equal records meet only as counts. Messages that hold no JSON object are no records.
    """
    columns = schemas.SEARCH_RECORD_TIMED.fieldNames()
    as_text = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    sent = messages.select(F.inline(json_objects(decode_utf8("value"), as_text))).withColumn("fetched_at", F.col("fetched_at").try_cast("timestamp"))
    side = lambda rows, name: rows.select(*columns, *[F.lit(int(name == n)).cast("bigint").alias(n) for n in ("landed", "published")])
    both = side(landed, "landed").unionByName(side(sent, "published"))
    return both.groupBy(*columns).agg(F.sum("landed").alias("landed"), F.sum("published").alias("published")).where("landed <> published")


# --- names over time ----------------------------------------------------------------------------

def video_name_history(records: DataFrame) -> DataFrame:
    """Under which title and channel name each video was known at any time, as periods without gaps.

    Repeated names are dropped within each day first, so a video with very many records has only
    its changes put in order at the end.
    """
    named = records.dropna(subset=["video_id", "title", "author"])
    names = named.groupBy("video_id", "fetched_at").agg(F.max(F.struct("title", "author")).alias("name"))

    def changes(rows: DataFrame, *keys) -> DataFrame:
        before = F.lag("name").over(Window.partitionBy("video_id", *keys).orderBy("fetched_at"))
        return rows.withColumn("_before", before).where(~F.col("name").eqNullSafe(F.col("_before"))).drop("_before")

    periods = changes(changes(names, utc_day("fetched_at")))
    until = F.lead("fetched_at").over(Window.partitionBy("video_id").orderBy("fetched_at"))
    return periods.select("video_id", "name.title", "name.author", F.col("fetched_at").alias("valid_from"), until.alias("valid_to"))


def run_video_name_history(spark: SparkSession, tables_dir: str, warehouse=None) -> DataFrame:
    """Replace warehouse table ``video_names``."""
    warehouse = warehouse or LakeWarehouse(f"{run_folder(spark, 'video_name_history')}/warehouse")
    warehouse.overwrite(video_name_history(read_table(spark, tables_dir, "video_stats")), "video_names")
    return warehouse.read(spark, "video_names")
