"""Declared schemas of every landed dataset and API response.

Declaring the schemas up front avoids an inference pass over the raw zone and keeps
batch and streaming reads identical.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Search-video record as landed by the collector: every count is text ("N/A" when hidden).
SEARCH_RECORD = _struct(
    ("video_id", S), ("title", S), ("author", S), ("views", S), ("likes", S), ("comments", S)
)
SEARCH_RECORD_TIMED = _struct(*[(f.name, f.dataType) for f in SEARCH_RECORD.fields], ("fetched_at", TS))

# Chart record as landed by the collector: counts are 64-bit integers (0 when hidden).
CHART_RECORD = _struct(
    ("video_id", S), ("title", S), ("category", S), ("views", L), ("likes", L), ("comments", L),
    ("published_date", S), ("fetched_at", TS),
)

# Broker message, the shape of Spark's Kafka source.
MESSAGE = _struct(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S), ("partition", I),
    ("offset", L), ("timestamp", TS), ("timestampType", I),
)

# Every member a video message may carry, read as text.
MESSAGE_FIELDS = (
    "video_id", "title", "author", "category", "views", "likes", "comments", "published_date", "fetched_at",
)
MESSAGE_BODY = _struct(*[(name, S) for name in MESSAGE_FIELDS])

SEARCH_TOPIC = "video_search"
CHART_TOPIC = "video_trending"

# Property listings file.
LISTINGS = _struct(
    ("listing_id", L), ("country", S), ("location", S), ("title", S), ("price_in_usd", D),
    ("apartment_total_area", S), ("apartment_living_area", S), ("apartment_rooms", D),
    ("apartment_bedrooms", D), ("apartment_bathrooms", D), ("building_construction_year", D),
    ("building_total_floors", D), ("apartment_floor", D), ("url", S),
)

# Flat post as exported in snapshots.
POST = _struct(("created_at", S), ("text", S), ("likes", L), ("retweets", L))

# Response bodies of the video API: only the members the jobs read.
SEARCH_BODY = _struct(("items", T.ArrayType(_struct(("id", _struct(("kind", S), ("videoId", S)))))))

VIDEO_ITEM = _struct(
    ("id", S),
    ("snippet", _struct(("title", S), ("channelTitle", S), ("categoryId", S), ("publishedAt", S))),
    ("statistics", _struct(("viewCount", S), ("likeCount", S), ("commentCount", S))),
)
VIDEOS_BODY = _struct(("items", T.ArrayType(VIDEO_ITEM)))

# Social post page body.
POST_ITEM = _struct(
    ("id", S), ("author_id", S), ("created_at", S), ("text", S),
    ("public_metrics", _struct(("retweet_count", L), ("reply_count", L), ("like_count", L), ("quote_count", L))),
)
POSTS_BODY = _struct(("data", T.ArrayType(POST_ITEM)))
