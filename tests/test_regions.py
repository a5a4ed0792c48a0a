"""Jobs over statistics by region, daily summaries, names and related videos, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from reelstat.plans import daily_summaries, regions, responses, videos
from tests import pyref
from tests.conftest import ODD, SF01, bag, spark_bag

TABLES = pytest.mark.parametrize("tables", [SF01, ODD], ids=["sf0.01", "odd"])
DAY = dt.timedelta(days=1)


def plain_readings(tables):
    """Times and views of every region and video, in order."""
    best = {}
    for r in pyref.rows(tables, "regional_stats"):
        if None not in (r["region"], r["video_id"], r["views"]):
            key = r["region"].upper(), r["video_id"], r["fetched_at"]
            best[key] = max(best.get(key, r["views"]), r["views"])
    found = defaultdict(list)
    for (region, video, at), views in sorted(best.items()):
        found[region, video].append((at, views))
    return found


@TABLES
def test_weekly_views(spark, tables):
    expected = []
    for key, readings in plain_readings(tables).items():
        days = {at.date(): views for at, views in readings}
        for day, views in days.items():
            week = [days[day - i * DAY] for i in range(7, 0, -1) if day - i * DAY in days]
            expected.append((*key, day, views, views - week[0] if week else None))
    assert spark_bag(regions.run_regional_weekly_views(spark, tables)) == bag(expected) != []


@TABLES
def test_view_trends(spark, tables):
    found = {(r.region, r.video_id): r for r in regions.run_regional_view_trends(spark, tables).collect()}
    readings = plain_readings(tables)
    assert found.keys() == readings.keys()
    for key, values in readings.items():
        assert found[key].readings == len(values)
        if len(values) == 1:
            assert found[key].views_per_day is None
        else:
            days = np.array([(at - values[0][0]) / DAY for at, _ in values])
            views = np.array([float(v) for _, v in values])
            slope = ((days - days.mean()) * (views - views.mean())).sum() / ((days - days.mean()) ** 2).sum()
            assert found[key].views_per_day == pytest.approx(slope, rel=1e-6, abs=2e-3)


@TABLES
def test_views_report(spark, tables):
    labels = {r["code"]: r["label"] for r in pyref.rows(tables, "category_codes")}
    latest = {}
    for r in pyref.rows(tables, "trending_stats"):
        if r["video_id"] is not None and r["category"] is not None:
            latest[r["video_id"]] = max(latest.get(r["video_id"], (r["fetched_at"], "")), (r["fetched_at"], r["category"]))
    gained, seen = Counter(), defaultdict(set)
    for (region, video), readings in plain_readings(tables).items():
        category = labels.get(latest[video][1]) if video in latest else None
        for (_, before), (at, views) in zip(readings, readings[1:]):
            for summed in range(8):
                flags = [bool(summed >> i & 1) for i in range(3)]
                key = *(None if f else v for f, v in zip(flags, (region, category, at.date().replace(day=1)))), *flags
                gained[key] += views - before
                seen[key].add(video)
    expected = [(*key, gain, len(seen[key])) for key, gain in gained.items()]
    assert spark_bag(regions.run_regional_views_report(spark, tables)) == bag(expected) != []


@TABLES
def test_chart_stay_sweeps(spark, tables):
    by_region, stays, expected = defaultdict(list), {}, []
    for r in pyref.rows(tables, "regional_stats"):
        if r["region"] is not None:
            by_region[r["region"].upper()].append((r["fetched_at"], r["video_id"]))
    for r in pyref.rows(tables, "trending_stats"):
        if r["video_id"] is not None:
            first, last = stays.get(r["video_id"], (r["fetched_at"],) * 2)
            stays[r["video_id"]] = min(first, r["fetched_at"]), max(last, r["fetched_at"])
    for region, rows in by_region.items():
        rows.sort(key=lambda row: row[0])
        sweeps = []
        for i, (at, video) in enumerate(rows):
            if i == 0 or (at - rows[i - 1][0]).total_seconds() > 60:
                sweeps.append((at, set()))
            sweeps[-1][1].add(video)
        for video, (first, last) in stays.items():
            inside = [seen for at, seen in sweeps if first <= at <= last]
            if inside:
                expected.append((video, region, len(inside), sum(video in seen for seen in inside)))
    assert spark_bag(regions.run_chart_stay_sweeps(spark, tables)) == bag(expected) != []


@TABLES
def test_active_videos(spark, tables):
    days = defaultdict(set)
    for name in ("video_stats", "trending_stats"):
        for r in pyref.rows(tables, name):
            if r["video_id"] is not None:
                days[r["fetched_at"].date()].add(r["video_id"])
    found = {(r.from_day, r.to_day): r.videos for r in daily_summaries.run_active_videos(spark, tables).collect()}
    assert found.keys() == {(day - (n - 1) * DAY, day) for day in days for n in (1, 7, 30, 365)}
    for (first, last), videos_found in found.items():
        exact = len(set().union(*(seen for day, seen in days.items() if first <= day <= last)))
        assert abs(videos_found - exact) <= max(1, 0.05 * exact)


def test_adding_a_day_leaves_other_summaries(spark, scratch_dir):
    rows = lambda *r: spark.createDataFrame([(v, dt.datetime(2024, 5, d, 12)) for v, d in r], "video_id string, fetched_at timestamp")
    folder = f"{scratch_dir}/days"
    daily_summaries.store_daily_videos(rows(("a", 1), ("b", 1), ("a", 2)), folder)
    before = set(spark.read.parquet(folder).inputFiles())
    daily_summaries.store_daily_videos(rows(("c", 3), ("c", 3)), folder)
    assert before < set(spark.read.parquet(folder).inputFiles())
    ranges = [(dt.date(2024, 5, 1), dt.date(2024, 5, 3)), (dt.date(2024, 5, 2), dt.date(2024, 5, 2)), (dt.date(2023, 1, 1), dt.date(2025, 1, 1))]
    answer = daily_summaries.active_videos(daily_summaries.stored_days(spark, folder), ranges)
    assert {(r.from_day, r.to_day): r.videos for r in answer.collect()} == dict(zip(ranges, [3, 1, 3]))


@TABLES
def test_video_name_history(spark, tables):
    names, expected = {}, []
    for r in pyref.rows(tables, "video_stats"):
        if None not in (r["video_id"], r["title"], r["author"]):
            key, name = (r["video_id"], r["fetched_at"]), (r["title"], r["author"])
            names[key] = max(names.get(key, name), name, key=lambda n: [x.encode() for x in n])
    periods = defaultdict(list)
    for (video, at), name in sorted(names.items()):
        if not periods[video] or periods[video][-1][0] != name:
            periods[video].append((name, at))
    for video, found in periods.items():
        ends = [at for _, at in found[1:]] + [None]
        expected += [(video, *name, at, end) for (name, at), end in zip(found, ends)]
    assert spark_bag(videos.run_video_name_history(spark, tables)) == bag(expected) != []


@TABLES
def test_related_videos(spark, tables):
    hits = defaultdict(set)
    for r in responses.run_search_hit_ids(spark, tables).collect():
        hits[r.response_id].add(r.video_id)
    alone = Counter(v for found in hits.values() for v in found)
    shared = Counter(pair for found in hits.values() for pair in permutations(found, 2))
    ranked = defaultdict(list)
    for (a, b), n in shared.items():
        ranked[a].append((-n, -n / (alone[a] + alone[b] - n), b.encode()))
    expected = [(a, i, b.decode(), -n, -s) for a, found in ranked.items() for i, (n, s, b) in enumerate(sorted(found)[:10], 1)]
    assert spark_bag(responses.run_related_videos(spark, tables)) == bag(expected) != []


def test_landed_and_published_records(spark):
    at = dt.datetime(2024, 5, 1, 12, 0, 0, 123456)
    landed = [("v", "t", None, "1", "2", "3", at)] * 2 + [("w", "t", "a", "1", "2", "3", at), (None,) * 7]
    sent = ['{"video_id":"v","title":"t","views":"1","likes":"2","comments":"3","fetched_at":"2024-05-01T12:00:00.123456Z"}'] * 3 + ["{}", "no record", None]
    frames = spark.createDataFrame(landed, "video_id string, title string, author string, views string, likes string, comments string, fetched_at timestamp"), spark.createDataFrame([(s and s.encode(),) for s in sent], "value binary")
    assert spark_bag(videos.landed_published_differences(*frames)) == bag([(*landed[0], 2, 3), (*landed[2], 1, 0)])
    assert videos.landed_published_differences(frames[0], frames[1].limit(0)).count() == 3
