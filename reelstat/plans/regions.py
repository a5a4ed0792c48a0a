"""Jobs over the video statistics by region (``regional_stats``).

Views are running totals within a region. Region codes compare without regard to case and are
given in upper case. A record that landed twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions import utc_day
from reelstat.operators import label_codes, latest_per_key
from reelstat.operators.spans import numbered_spans, slots
from reelstat.plans.trending import chart_tenure
from reelstat.session import read_table

VIDEO = ["region", "video_id"]
#: Records of one region at most a minute apart belong to one sweep.
SWEEP_GAP = 60_000_000
DAY_MICROS = 86_400_000_000


def readings(regional: DataFrame) -> DataFrame:
    """One reading per region, video and time, with the greatest views if there are several."""
    complete = regional.withColumn("region", F.upper("region")).dropna(subset=[*VIDEO, "views"])
    return complete.groupBy(*VIDEO, "fetched_at").agg(F.max("views").alias("views"))


# --- growth per video and region ----------------------------------------------------------------

def weekly_views(regional: DataFrame) -> DataFrame:
    """Per region, video and day with a reading: the day's last total and what it gained over the
    earliest day with a reading among the seven before.

    Readings are reduced to days first, so even the most watched video has few rows to put in order.
    """
    daily = readings(regional).withColumn("day", utc_day("fetched_at"))
    daily = latest_per_key(daily, [*VIDEO, "day"], ["fetched_at", "views"], ["views"])
    week = Window.partitionBy(*VIDEO).orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    return daily.select(*VIDEO, "day", "views", (F.col("views") - F.first("views").over(week)).alias("views_gained"))


def run_regional_weekly_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_views(read_table(spark, tables_dir, "regional_stats"))


def view_trends(regional: DataFrame) -> DataFrame:
    """Per region and video: the number of readings and the slope of the line that fits them best, in
    views per day; NULL for a single reading. The sums behind it combine before the shuffle."""
    days = F.unix_micros("fetched_at") / F.lit(DAY_MICROS)
    return readings(regional).groupBy(*VIDEO).agg(
        F.count(F.lit(1)).alias("readings"), F.round(F.regr_slope(F.col("views").cast("double"), days), 3).alias("views_per_day")
    )


def run_regional_view_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return view_trends(read_table(spark, tables_dir, "regional_stats"))


# --- report with subtotals ----------------------------------------------------------------------

def views_report(regional: DataFrame, chart: DataFrame, codes: DataFrame) -> DataFrame:
    """Views gained by region, category and month, with all subtotals up to the grand total.

    A column summed over is NULL and its ``all_`` flag is true, which tells a subtotal from the
    videos without a known category. Gains are added up per video first, so the subtotals are made
    from far fewer rows than there are readings.
    """
    before = F.lag("views").over(Window.partitionBy(*VIDEO).orderBy("fetched_at"))
    gains = readings(regional).select(*VIDEO, F.trunc(utc_day("fetched_at"), "month").alias("month"), (F.col("views") - before).alias("gain"))
    by_video = gains.where("gain IS NOT NULL").groupBy("region", "month", "video_id").agg(F.sum("gain").alias("gain"))
    known = chart.where("video_id IS NOT NULL AND category IS NOT NULL").withColumnRenamed("video_id", "_video")
    latest = label_codes(latest_per_key(known, "_video", ["fetched_at", "category"], ["category"]), "category", codes)
    labelled = by_video.join(latest.select("_video", "category"), F.col("video_id") == F.col("_video"), "left")
    flags = {"all_regions": "region", "all_categories": "category", "all_months": "month"}
    return labelled.cube("region", "category", "month").agg(
        *[(F.grouping(column) == 1).alias(flag) for flag, column in flags.items()],
        F.sum("gain").cast("bigint").alias("views_gained"),
        F.count_distinct("video_id").alias("videos"),
    )


def run_regional_views_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views_report(*[read_table(spark, tables_dir, name) for name in ("regional_stats", "trending_stats", "category_codes")])


# --- sweeps during chart stays ------------------------------------------------------------------

def chart_stay_sweeps(regional: DataFrame, chart: DataFrame) -> DataFrame:
    """Per video on the chart and region: the regional sweeps during its stay, and how many of them
    hold the video.

    Sweeps are counted up by calendar day, so the number within a stay is the difference of two
    counts, each looked up by day; a stay is never compared with the sweeps one by one.
    """
    swept = regional.withColumn("region", F.upper("region")).where("region IS NOT NULL")
    numbered = numbered_spans(slots(swept, ["region"], "fetched_at", SWEEP_GAP), ["region"], SWEEP_GAP)
    sweeps = numbered.select("region", F.col("span_start").alias("at")).distinct()

    # per region and calendar day: how many sweeps there were before it, and the times of its own
    by_day = sweeps.groupBy("region", utc_day("at").alias("day")).agg(F.collect_list("at").alias("times"))
    first_day, last_day = (F.lit(day).cast("date") for day in by_day.agg(F.min("day"), F.max("day")).first())
    calendar = by_day.select("region").distinct().select("region", F.explode(F.sequence(first_day, last_day)).alias("day"))
    filled = calendar.join(by_day, ["region", "day"], "left").withColumn("times", F.coalesce("times", F.array().cast("array<timestamp>")))
    earlier = Window.partitionBy("region").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    counted = filled.withColumn("before", F.coalesce(F.sum(F.size("times")).over(earlier), F.lit(0)))

    stays = chart_tenure(chart).select("video_id", "first_seen", "last_seen")
    on_calendar = lambda at: F.greatest(first_day, F.least(last_day, utc_day(at)))
    until = lambda at, passed: F.col("before") + F.size(F.filter("times", lambda t: passed(t, F.col(at))))
    started = stays.withColumn("day", on_calendar("first_seen")).join(counted, "day")
    started = started.select("video_id", "region", "last_seen", until("first_seen", lambda t, at: t < at).alias("_missed"))
    ended = started.withColumn("day", on_calendar("last_seen")).join(counted, ["region", "day"])
    inside = ended.select("video_id", "region", (until("last_seen", lambda t, at: t <= at) - F.col("_missed")).alias("sweeps"))

    slot = F.floor(F.unix_micros("fetched_at") / F.lit(SWEEP_GAP)).alias("slot")
    seen = swept.where("video_id IS NOT NULL").select("region", "video_id", slot).distinct()
    seen = seen.join(numbered.select("region", "slot", "span_start"), ["region", "slot"]).select("region", "video_id", "span_start").distinct()
    covered = seen.join(stays, "video_id").where("span_start BETWEEN first_seen AND last_seen").groupBy("video_id", "region").count()
    found = inside.where("sweeps > 0").join(covered, ["video_id", "region"], "left")
    return found.select("video_id", "region", F.col("sweeps").cast("bigint").alias("sweeps"), F.coalesce("count", F.lit(0)).alias("covered"))


def run_chart_stay_sweeps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_stay_sweeps(read_table(spark, tables_dir, "regional_stats"), read_table(spark, tables_dir, "trending_stats"))
