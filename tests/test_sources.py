"""Round trips through the lake formats keep values and types. Rows are made up for the
tests and include odd values (NULLs, quotes, commas, line breaks, non-Latin text)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from reelstat import schemas
from reelstat.plans.posts import read_post_snapshots
from reelstat.sources import convert_records, export_snapshots, land_raw, read_avro, scan_csv, scan_json, write_csv
from tests.conftest import spark_bag

ODD_TEXT = ['plain', 'with, comma', 'with "quotes"', 'two\nlines', 'emoji 🎸 and 旅行', '  spaced  ', '', None]


def _records(spark):
    ts = dt.datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [(f"v{i}", t, "a", "1", "N/A", None, ts + dt.timedelta(days=i)) for i, t in enumerate(ODD_TEXT)]
    return spark.createDataFrame(rows, schemas.SEARCH_RECORD_TIMED)


def test_land_raw_appends_and_reads_back_exactly(spark, scratch_dir):
    df = _records(spark)
    raw = os.path.join(scratch_dir, "raw")
    land_raw(df, raw)
    land_raw(df.limit(2), raw)
    back = scan_json(spark, raw, schemas.SEARCH_RECORD_TIMED)
    assert back.count() == df.count() + 2
    assert set(spark_bag(back)) == set(spark_bag(df))


def test_avro_conversion_round_trip(spark, scratch_dir):
    df = _records(spark)
    land_raw(df, os.path.join(scratch_dir, "raw"))
    convert_records(spark, os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "avro"), "avro", schemas.SEARCH_RECORD_TIMED)
    assert spark_bag(read_avro(spark, os.path.join(scratch_dir, "avro"))) == spark_bag(df)


def test_snapshots_are_pretty_arrays_one_file_per_page(spark, scratch_dir):
    t0 = dt.datetime(2024, 5, 1, 12, 0, 0)
    rows = [(1, t0, "2024-05-01 11:00:00", ODD_TEXT[i], i, None) for i in range(5)]
    rows += [(2, t0 + dt.timedelta(seconds=5), None, "x", None, 3), (3, t0, None, "same second", 1, 1)]
    df = spark.createDataFrame(rows, "page_id long, fetched_at timestamp, created_at string, text string, likes long, retweets long")
    root = os.path.join(scratch_dir, "snap")
    export_snapshots(df, root, "posts", "fetched_at", "page_id", ["created_at", "text", "likes", "retweets"])
    folders = sorted(f for f in os.listdir(root) if f.startswith("snapshot="))
    assert folders == ["snapshot=posts_20240501_120000", "snapshot=posts_20240501_120005"]
    files = [f for f in os.listdir(os.path.join(root, folders[0])) if f.endswith(".txt")]
    assert len(files) == 2
    text = open(os.path.join(root, folders[0], files[0]), encoding="utf-8").read()
    assert text.lstrip().startswith("[") and text.count("\n") > 3
    back = read_post_snapshots(spark, root)
    assert spark_bag(back) == spark_bag(df.select("created_at", "text", "likes", "retweets"))


def test_large_csv_files_are_split_unless_fields_hold_line_breaks(spark, scratch_dir):
    rows = spark.range(20_000).selectExpr("id", "concat('a \"quoted\", name ', id) AS name")
    for name, frame in (("flat", rows), ("broken", rows.withColumn("name", F.regexp_replace("name", "name", "\n")))):
        write_csv(frame.coalesce(1), f"{scratch_dir}/{name}")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        flat, broken = (scan_csv(spark, f"{scratch_dir}/{name}", rows.schema) for name in ("flat", "broken"))
        assert flat.select(F.spark_partition_id()).distinct().count() > 3
        assert spark_bag(flat) == spark_bag(rows)
        assert broken.count() == 20_000 and broken.where("name LIKE '%\n%'").count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
