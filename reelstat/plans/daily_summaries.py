"""Distinct videos over any range of days, from stored daily summaries.

A summary is a HyperLogLog sketch of the videos fetched on one day. Its size does not depend on
their number, and sketches of several days can be merged, so a range is answered without reading
records again. Counts are off by less than 1% most of the time.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions import utc_day
from reelstat.session import read_table, run_folder

#: Sketches have 2**14 registers: a standard error of 0.8%.
REGISTERS_LOG2 = 14
#: Summaries are also merged by this many days, which long ranges use.
BLOCK = 16


def store_daily_videos(records: DataFrame, folder: str) -> None:
    """Store one summary for each UTC day of the records (video_id, fetched_at), replacing that day's. Other days stay as they are."""
    seen = records.where("video_id IS NOT NULL").select("video_id", utc_day("fetched_at").alias("day"))
    daily = seen.groupBy("day").agg(F.hll_sketch_agg("video_id", REGISTERS_LOG2).alias("videos"))
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)


def stored_days(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("videos binary, day date").parquet(folder)


def trailing_ranges(days: DataFrame, lengths: Iterable[int] = (1, 7, 30, 365)) -> DataFrame:
    """For every day, the ranges of so many days that end with it."""
    length = F.explode(F.array(*map(F.lit, lengths))).alias("length")
    return days.select("day", length).select(F.expr("date_sub(day, length - 1)").alias("from_day"), F.col("day").alias("to_day"))


def active_videos(summaries: DataFrame, ranges: DataFrame | list[tuple[date, date]]) -> DataFrame:
    """Roughly how many distinct videos were fetched in each range of days, both ends included.

    A range is put together from whole blocks of days and the single days around them. Ranges
    without a summary give no row.
    """
    if isinstance(ranges, list):
        ranges = summaries.sparkSession.createDataFrame(ranges, "from_day date, to_day date")
    start = lambda day: F.date_sub(day, F.pmod(F.unix_date(day), F.lit(BLOCK)))
    blocks = summaries.groupBy(start(F.col("day")).alias("day")).agg(F.hll_union_agg("videos").alias("videos")).withColumn("days", F.lit(BLOCK))
    pieces = summaries.select("day", "videos", F.lit(1).alias("days")).unionByName(blocks)

    def piece(day):
        inside = (start(day) >= F.col("from_day")) & (F.date_add(start(day), BLOCK - 1) <= F.col("to_day"))
        return F.when(inside, F.struct(start(day).alias("day"), F.lit(BLOCK).alias("days"))).otherwise(F.struct(day.alias("day"), F.lit(1).alias("days")))

    needed = F.array_distinct(F.transform(F.sequence("from_day", "to_day"), piece))
    parts = ranges.distinct().select("from_day", "to_day", F.inline(needed)).join(pieces, ["day", "days"])
    return parts.groupBy("from_day", "to_day").agg(F.hll_sketch_estimate(F.hll_union_agg("videos")).alias("videos"))


def run_active_videos(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Summaries of both record tables, and the videos of the last 1, 7, 30 and 365 days for every day."""
    folder = folder or f"{run_folder(spark, 'active_videos')}/daily_videos"
    records = [read_table(spark, tables_dir, name).select("video_id", "fetched_at") for name in ("video_stats", "trending_stats")]
    store_daily_videos(records[0].unionByName(records[1]), folder)
    summaries = stored_days(spark, folder)
    return active_videos(summaries, trailing_ranges(summaries.select("day")))
