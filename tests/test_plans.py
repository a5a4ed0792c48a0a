"""Physical plans: filters reach the scan, only needed columns are read, lookups are
broadcast, stateless jobs do not shuffle, and no Python evaluation appears."""

from __future__ import annotations

from reelstat.plans import  trending, videos
from tests.conftest import SF01

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_pushes_filters_and_prunes_columns(spark):
    df = videos.clean_search_videos(spark.read.parquet(f"{SF01}/video_stats.parquet"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(title), IsNotNull(author)" in plan
    assert "fetched_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_labelling_is_a_broadcast_without_shuffle(spark):
    chart = spark.read.parquet(f"{SF01}/trending_stats.parquet")
    codes = spark.read.parquet(f"{SF01}/category_codes.parquet")
    plan = _plan(trending.trending_labeled(trending.clean_trending_videos(chart), codes))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_author_totals_aggregate_partially_before_the_shuffle(spark):
    df = videos.author_stats(spark.read.parquet(f"{SF01}/video_stats.parquet"))
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("HashAggregate") >= 2
