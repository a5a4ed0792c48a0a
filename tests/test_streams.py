"""Streams over several landed message files: equal to the batch result, restart-safe,
replay-safe and failure-safe."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from reelstat import schemas
from reelstat.sources import LakeWarehouse, read_topic
from tests.conftest import SF01, spark_bag


@pytest.fixture
def topic_dir(spark, scratch_dir):
    """The sf0.01 messages split into four landed files by offset."""
    path = os.path.join(scratch_dir, "topic")
    msgs = spark.read.parquet(f"{SF01}/video_messages.parquet")
    for i in range(4):
        msgs.where(F.col("offset") % 4 == i).coalesce(1).write.parquet(f"{path}/part{i}")
    for i in range(4):
        sub = f"{path}/part{i}"
        for name in os.listdir(sub):
            if name.endswith(".parquet"):
                os.rename(os.path.join(sub, name), os.path.join(path, f"messages-{i}.parquet"))
    return path


def _stream(spark, topic_dir):
    return read_topic(spark, [schemas.SEARCH_TOPIC], landed_dir=topic_dir, landed_glob="messages-*.parquet",
                      max_files_per_trigger=1)


def _batch(spark, topic_dir):
    return read_topic(spark, [schemas.SEARCH_TOPIC], landed_dir=topic_dir, landed_glob="messages-*.parquet", streaming=False)


def test_replayed_batch_adds_no_duplicates(spark, scratch_dir):
    wh = LakeWarehouse(os.path.join(scratch_dir, "wh"))
    df = spark.createDataFrame([("v1", 1), ("v2", 2)], "video_id string, views int")
    wh.append_batch(df, "t", 0)
    wh.append_batch(df, "t", 1)
    wh.append_batch(df, "t", 1)
    assert wh.read(spark, "t").count() == 4


def test_a_batch_writes_only_its_own_keys(spark, scratch_dir):
    wh = LakeWarehouse(os.path.join(scratch_dir, "wh"), fold_every=3)
    total = lambda df: df.groupBy("k").agg(F.sum("n").alias("n"))
    for batch_id, keys in enumerate([["a", "a", "b"], ["c"], [], ["b"], ["b"]]):
        rows = spark.createDataFrame([(k, 1) for k in keys], "k string, n bigint")
        for _ in range(2):  # the second time is a replay
            wh.append_part(total(rows), "t", batch_id, total)
        written = spark.read.schema("k string").parquet(f"{wh.path('t')}/stream_id=none/batch_id={batch_id}")
        assert {r.k for r in written.collect()} == set(keys)
    assert spark_bag(total(wh.read(spark, "t", rows.schema))) == [("a", 2), ("b", 3), ("c", 1)]


def test_readers_ignore_a_batch_still_being_written(spark, scratch_dir):
    wh = LakeWarehouse(os.path.join(scratch_dir, "wh"))
    one = spark.createDataFrame([("v1", 1)], "video_id string, views int")
    assert wh.read(spark, "t", one.schema).count() == 0
    wh.append_batch(one, "t", 0)
    shutil.copytree(f"{wh.path('t')}/stream_id=none/batch_id=0", f"{wh.path('t')}/stream_id=none/batch_id=1", ignore=shutil.ignore_patterns("*SUCCESS*"))
    assert spark_bag(wh.read(spark, "t", one.schema)) == [("v1", 1)]
