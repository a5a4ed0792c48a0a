"""Jobs over landed chart records (``trending_stats``) and the category code table.

A chart record is one video on one most-popular chart fetch, with 64-bit counts (0 when
hidden), the raw category code and the publish time as ISO text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat import schemas
from reelstat.functions import engagement_rate, utc_day
from reelstat.operators import drop_incomplete, keep_columns, label_codes, ranked_top, require_non_null
from reelstat.operators.ordering import prior_max
from reelstat.session import read_table, run_folder
from reelstat.sources import LakeWarehouse, convert_records, scan_parquet, sink_parquet

CLEAN_COLUMNS = ["title", "category", "views", "likes", "comments", "published_date"]
STREAM_COLUMNS = ["video_id", "title", "category", "views", "likes", "comments", "published_date"]


def clean_trending_videos(chart: DataFrame) -> DataFrame:
    """Keep title, category, counts and publish date; drop rows with any of them NULL.
    Unknown codes, empty strings and zero counts survive; counts stay 64-bit."""
    return drop_incomplete(keep_columns(chart, CLEAN_COLUMNS))


CLEAN_TRENDING_VIDEOS_SQL = """
SELECT title, category, views, likes, comments, published_date FROM trending_stats
WHERE title IS NOT NULL AND category IS NOT NULL AND views IS NOT NULL AND likes IS NOT NULL
  AND comments IS NOT NULL AND published_date IS NOT NULL
"""


def run_clean_trending_videos(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Read every landed chart record and replace the cleaned chart folder."""
    lake = lake or run_folder(spark, "clean_trending_videos")
    sink_parquet(clean_trending_videos(read_table(spark, tables_dir, "trending_stats")), f"{lake}/cleaned/chart")
    return scan_parquet(spark, f"{lake}/cleaned/chart")


def trending_labeled(cleaned: DataFrame, codes: DataFrame) -> DataFrame:
    """Cleaned chart records with the category code replaced by its label (exact text
    match; no match gives NULL and keeps the row)."""
    return label_codes(cleaned, "category", codes)


TRENDING_LABELED_SQL = f"""
SELECT c.title, k.label AS category, c.views, c.likes, c.comments, c.published_date
FROM ({CLEAN_TRENDING_VIDEOS_SQL}) AS c LEFT JOIN category_codes AS k ON c.category = k.code
"""


def run_trending_labeled(spark: SparkSession, tables_dir: str, lake: str | None = None, warehouse=None) -> DataFrame:
    """The staged chart job: clean -> cleaned folder -> label -> labelled folder ->
    warehouse table ``youtube_trending`` (replaced)."""
    lake = lake or run_folder(spark, "trending_labeled")
    warehouse = warehouse or LakeWarehouse(f"{lake}/warehouse")
    cleaned = run_clean_trending_videos(spark, tables_dir, lake)
    labeled = trending_labeled(cleaned, read_table(spark, tables_dir, "category_codes"))
    sink_parquet(labeled, f"{lake}/labeled/chart")
    warehouse.overwrite(scan_parquet(spark, f"{lake}/labeled/chart"), "youtube_trending")
    return warehouse.read(spark, "youtube_trending")


def category_code_counts(chart: DataFrame, codes: DataFrame) -> DataFrame:
    """Per raw category value (exact text, NULL one group): its label, whether it is known,
    and how many records carry it. Counting happens before the lookup, so only one row per
    distinct code meets the code table."""
    counts = chart.groupBy("category").agg(F.count(F.lit(1)).alias("records"))
    labeled = label_codes(counts, "category", codes, out_col="label")
    return labeled.select("category", "label", F.col("label").isNotNull().alias("known"), "records")


def run_category_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_code_counts(read_table(spark, tables_dir, "trending_stats"), read_table(spark, tables_dir, "category_codes"))


CATEGORY_CODE_COUNTS_SQL = """
SELECT t.category, k.label, k.label IS NOT NULL AS known, t.records
FROM (SELECT category, COUNT(*) AS records FROM trending_stats GROUP BY category) AS t
LEFT JOIN category_codes AS k ON t.category = k.code
"""


def category_stats(labeled: DataFrame) -> DataFrame:
    """Per label (codes sharing a label form one group, unknown codes the NULL group):
    records, total views, mean likes and mean likes-per-view over rows with views > 0."""
    return labeled.groupBy("category").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("views").cast("bigint").alias("total_views"),
        F.avg("likes").alias("avg_likes"),
        F.avg(F.when(F.col("views") > 0, engagement_rate("likes", "views"))).alias("avg_engagement"),
    )


def run_category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    chart = read_table(spark, tables_dir, "trending_stats")
    return category_stats(trending_labeled(clean_trending_videos(chart), read_table(spark, tables_dir, "category_codes")))


CATEGORY_STATS_SQL = f"""
SELECT category, COUNT(*) AS records, CAST(SUM(views) AS BIGINT) AS total_views, AVG(likes) AS avg_likes,
       AVG(CASE WHEN views > 0 THEN CAST(likes AS DOUBLE) / views END) AS avg_engagement
FROM ({TRENDING_LABELED_SQL}) AS l
GROUP BY category
"""


def chart_tenure(chart: DataFrame) -> DataFrame:
    """Per video: first and last fetch, distinct UTC days seen, peak views, records."""
    return (
        chart.where(F.col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count_distinct(utc_day("fetched_at")).alias("days"),
            F.max("views").alias("peak_views"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def run_chart_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_tenure(read_table(spark, tables_dir, "trending_stats"))


CHART_TENURE_SQL = """
SELECT video_id, MIN(fetched_at) AS first_seen, MAX(fetched_at) AS last_seen,
       COUNT(DISTINCT CAST(timezone('UTC', fetched_at) AS DATE)) AS days, MAX(views) AS peak_views,
       COUNT(*) AS records
FROM trending_stats WHERE video_id IS NOT NULL GROUP BY video_id
"""


def top_chart_videos(chart: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` videos with the highest peak views (ties by id), ranked from 1."""
    peaks = chart.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(F.max("views").alias("views"))
    ranked = ranked_top(peaks, [F.desc_nulls_last("views"), F.asc("video_id")], n)
    return ranked.select(F.col("rank").cast("int"), "video_id", "views")


def run_top_chart_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_chart_videos(read_table(spark, tables_dir, "trending_stats"))


TOP_CHART_VIDEOS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY views DESC NULLS LAST, video_id) AS INTEGER) AS rank, video_id, views
FROM (SELECT video_id, MAX(views) AS views FROM trending_stats WHERE video_id IS NOT NULL GROUP BY video_id) AS p
ORDER BY views DESC NULLS LAST, video_id LIMIT 100
"""


def chart_stream_rows(chart: DataFrame, codes: DataFrame, extra: list[str] = ()) -> DataFrame:
    """The chart stream's rules on typed records: counts must fit 32 bits (others become
    NULL), rows with any NULL among the seven fields are dropped, then codes are labelled."""
    typed = chart.withColumns({c: F.col(c).try_cast("int") for c in ("views", "likes", "comments")})
    kept = require_non_null(typed, STREAM_COLUMNS).select(*STREAM_COLUMNS, *extra)
    return label_codes(kept, "category", codes)


def run_trending_stream_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the chart stream table from landed chart records in one batch."""
    chart = read_table(spark, tables_dir, "trending_stats")
    return chart_stream_rows(chart, read_table(spark, tables_dir, "category_codes"), ["fetched_at"])


TRENDING_STREAM_BACKFILL_SQL = """
SELECT t.video_id, t.title, k.label AS category, t.views, t.likes, t.comments, t.published_date, t.fetched_at
FROM (SELECT video_id, title, category, TRY_CAST(views AS INTEGER) AS views, TRY_CAST(likes AS INTEGER) AS likes,
             TRY_CAST(comments AS INTEGER) AS comments, published_date, fetched_at FROM trending_stats) AS t
LEFT JOIN category_codes AS k ON t.category = k.code
WHERE t.video_id IS NOT NULL AND t.title IS NOT NULL AND t.category IS NOT NULL AND t.views IS NOT NULL
  AND t.likes IS NOT NULL AND t.comments IS NOT NULL AND t.published_date IS NOT NULL
"""


def chart_records_with_author(chart: DataFrame, searched: DataFrame) -> DataFrame:
    """Every chart record with the channel that published the video, as search records knew it
    when the chart was fetched: ``author`` from the latest search record up to then that names
    one (the greatest of several at that time), and ``author_seen_at``. Both are NULL without.

    The two sides are merged into one stream of events per video and scanned in blocks of a day,
    so a video with a third of all records is never sorted in one task.
    """
    seen = searched.where("video_id IS NOT NULL AND author IS NOT NULL").groupBy("video_id", "fetched_at").agg(F.max("author").alias("author"))
    micros = F.unix_micros("fetched_at")
    # doubled, so that a search record comes before a chart record of the same instant
    known = seen.select("video_id", (micros * 2).alias("_at"), F.struct("fetched_at", "author").alias("_seen"))
    events = chart.withColumn("_at", micros * 2 + 1).unionByName(known, allowMissingColumns=True)
    scanned = prior_max(events, ["video_id"], "_at", "_seen", "_last", block_size=2 * 86_400_000_000)
    return scanned.where("_seen IS NULL").select(
        *chart.columns, F.col("_last.author").alias("author"), F.col("_last.fetched_at").alias("author_seen_at")
    )


def run_chart_records_with_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_records_with_author(read_table(spark, tables_dir, "trending_stats"), read_table(spark, tables_dir, "video_stats"))


CHART_RECORDS_WITH_AUTHOR_SQL = """
SELECT t.*, s.author, s.fetched_at AS author_seen_at
FROM trending_stats AS t ASOF LEFT JOIN (
    SELECT video_id, fetched_at, MAX(author) AS author FROM video_stats
    WHERE video_id IS NOT NULL AND author IS NOT NULL GROUP BY video_id, fetched_at
) AS s ON t.video_id = s.video_id AND t.fetched_at >= s.fetched_at
"""


def convert_chart_records(spark: SparkSession, raw_dir: str, dst: str) -> DataFrame:
    """Convert landed JSON chart records to a typed Parquet dataset in its own folder and
    read it back."""
    convert_records(spark, raw_dir, dst, "parquet", schemas.CHART_RECORD)
    return scan_parquet(spark, dst)
