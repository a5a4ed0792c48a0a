"""Hand-written edge cases for the semantic rules of the jobs, on small frames built here.
All names, ids and values below are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from reelstat import schemas
from reelstat.functions import first_number, format_wall_clock, to_count
from reelstat.operators import keyword_select, label_codes
from reelstat.plans import  trending, videos
from tests.conftest import SF01


def _videos(spark, rows):
    return spark.createDataFrame(rows, "video_id string, title string, author string, views string, likes string, comments string")


def test_batch_keeps_na_rows_and_stream_drops_them(spark):
    df = _videos(spark, [("v1", "t", "a", "100", "10", "1"), ("v2", "t", "a", "50", "N/A", "2")])
    stats = videos.author_stats(videos.clean_search_videos(df)).collect()
    assert [tuple(r) for r in stats] == [("a", 150.0, 10.0, 3.0)]
    kept = videos.engagement_rows(df).collect()
    assert [r.video_id for r in kept] == ["v1"]


def test_author_without_numeric_likes_gets_null_mean(spark):
    df = _videos(spark, [("v1", "t", "b", "5", "N/A", "x"), ("v2", "t", "b", " 7 ", "", "3")])
    row = videos.author_stats(df).collect()[0]
    assert row.total_views == 12.0 and row.avg_likes is None and row.total_comments == 3.0


def test_authors_compare_as_exact_text(spark):
    df = _videos(spark, [("v1", "t", "A ", "1", "1", "1"), ("v2", "t", "a", "2", "2", "2"), ("v3", "t", "A", "4", "4", "4")])
    assert {r.author for r in videos.author_stats(df).collect()} == {"A ", "a", "A"}


def test_counts_at_the_32_bit_edge(spark):
    df = spark.createDataFrame([("2147483647",), ("2147483648",), (" +12 ",), ("12.7",), ("N/A",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(to_count("v")).collect()]
    assert got == [2147483647, None, 12, None, None, None, None]
    wide = [r[0] for r in df.select(to_count("v", "bigint")).collect()]
    assert wide[:3] == [2147483647, 2147483648, 12]


def test_zero_views_keep_the_row_with_null_rate(spark):
    df = _videos(spark, [("v1", "t", "a", "0", "5", "1"), ("v2", "t", "a", "4", "1", "0")])
    got = sorted((r.video_id, r.engagement_rate) for r in videos.engagement_rows(df).collect())
    assert got == [("v1", None), ("v2", 0.25)]


def test_category_labels_match_exact_text(spark):
    codes = spark.read.parquet(f"{SF01}/category_codes.parquet")
    df = spark.createDataFrame([(c,) for c in ["10", "23", "34", "99", "01", "10 ", None]], "category string")
    got = [r.category for r in label_codes(df, "category", codes).orderBy(F.monotonically_increasing_id()).collect()]
    assert sorted(got, key=str) == sorted(["Music", "Comedy", "Comedy", None, None, None, None], key=str)


def test_clean_then_label_drops_null_code_but_keeps_unknown(spark):
    codes = spark.createDataFrame([("10", "Music")], "code string, label string")
    chart = spark.createDataFrame(
        [("v", "t", "10", 1, 1, 1, "d", None), ("v", "t", "99", 3_000_000_000, 1, 1, "d", None), ("v", "t", None, 1, 1, 1, "d", None)],
        schemas.CHART_RECORD,
    )
    out = trending.trending_labeled(trending.clean_trending_videos(chart), codes).collect()
    assert sorted(((r.category, r.views) for r in out), key=repr) == sorted([("Music", 1), (None, 3_000_000_000)], key=repr)


def test_area_is_first_ascii_digit_run(spark):
    df = spark.createDataFrame([(t,) for t in ["120 m²", "100.9 m²", "1 200 m²", "0 m²", "unknown", "approx. 85 m²", "٦٣ m²", "", None]], "a string")
    assert [r[0] for r in df.select(first_number("a")).collect()] == [120.0, 100.0, 1.0, 0.0, None, 85.0, None, None, None]


def _listings(spark, rows):
    base = {c: None for c in schemas.LISTINGS.fieldNames()}
    full = [dict(base, **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in schemas.LISTINGS.fieldNames()) for r in full], schemas.LISTINGS)


def test_repeated_records_count_twice(spark):
    df = _videos(spark, [("v1", "t", "a", "10", "1", "1")] * 2)
    assert videos.author_stats(df).collect()[0].total_views == 20.0
    assert videos.author_stats_dedup(df.withColumn("fetched_at", F.lit(None).cast("timestamp"))).collect()[0].total_views == 10.0


def test_wall_clock_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10T02:30:00.000Z",), ("2024-11-03T01:30:00.250Z",), ("junk",), (None,)], "t string")
        assert [r[0] for r in df.select(format_wall_clock("t")).collect()] == [
            "2024-03-10 02:30:00", "2024-11-03 01:30:00", None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_keyword_terms_ignore_case_and_order(spark):
    df = spark.createDataFrame([("Best SEAFOOD on the Street",), ("street only",), (None,), ("FOOD street",)], "title string")
    hits = sorted(r.title for r in keyword_select(df, "title", "Street  FOOD").collect())
    assert hits == ["Best SEAFOOD on the Street", "FOOD street"]
    assert keyword_select(df, "title", "   ").count() == 3


def test_missing_statistics_default_per_endpoint(spark):
    from reelstat.operators.ingest import normalize_trending, normalize_videos

    body = json.dumps({"items": [{"id": "a", "snippet": {"title": "x"}, "statistics": {"viewCount": "5"}},
                                 {"id": "b", "snippet": {}}]})
    df = spark.createDataFrame([(body,), ('{"items": [', ), ('{"error": {"code": 403}}',)], "body string")
    assert sorted(tuple(r) for r in normalize_videos(df).collect()) == [
        ("a", "x", None, "5", "N/A", "N/A"), ("b", None, None, "N/A", "N/A", "N/A")]
    assert sorted(tuple(r)[3:6] for r in normalize_trending(df).collect()) == [(0, 0, 0), (5, 0, 0)]
