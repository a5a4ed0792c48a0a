"""Brute-force Python versions of the jobs whose input is raw JSON, used as test oracles.

They read the Parquet tables with pyarrow and apply each rule row by row, with no Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

_WS = "[ \t\n\x0b\f\r]*"


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def json_object(text):
    """The parsed object, or None when the text is not one JSON object."""
    if text is None:
        return None
    if isinstance(text, (bytes, bytearray)):
        text = bytes(text).decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def member_text(obj: dict, key: str):
    v = obj.get(key)
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return json.dumps(v)


def whole(text, bits: int = 32):
    if text is None:
        return None
    m = re.fullmatch(f"{_WS}([+-]?[0-9]+){_WS}", text)
    if not m:
        return None
    x = int(m.group(1))
    return x if -(2 ** (bits - 1)) <= x < 2 ** (bits - 1) else None


def hits(tables_dir: str) -> list[tuple]:
    out = []
    for r in rows(tables_dir, "api_responses"):
        if r["endpoint"] != "search":
            continue
        body = json_object(r["body"])
        items = body.get("items") if body else None
        for it in items if isinstance(items, list) else []:
            vid = (it.get("id") or {}).get("videoId") if isinstance(it, dict) and isinstance(it.get("id"), dict) else None
            if vid is not None:
                out.append((r["response_id"], r["fetch_id"], r["query"], vid))
    return out


def _stat(it, key, default):
    stats = it.get("statistics")
    v = stats.get(key) if isinstance(stats, dict) else None
    return default if v is None else v


def video_details(tables_dir: str) -> list[tuple]:
    out = []
    for r in rows(tables_dir, "api_responses"):
        if r["endpoint"] != "videos":
            continue
        body = json_object(r["body"])
        items = body.get("items") if body else None
        for it in items if isinstance(items, list) else []:
            snip = it.get("snippet") or {}
            out.append((r["response_id"], r["fetch_id"], it.get("id"), snip.get("title"), snip.get("channelTitle"),
                        _stat(it, "viewCount", "N/A"), _stat(it, "likeCount", "N/A"), _stat(it, "commentCount", "N/A")))
    return out


def chart_records(tables_dir: str) -> list[tuple]:
    out = []
    for r in rows(tables_dir, "api_responses"):
        if r["endpoint"] != "chart":
            continue
        body = json_object(r["body"])
        items = body.get("items") if body else None
        for it in items if isinstance(items, list) else []:
            snip = it.get("snippet") or {}
            counts = []
            for k in ("viewCount", "likeCount", "commentCount"):
                v = _stat(it, k, None)
                counts.append(0 if v is None else whole(v, 64))
            out.append((r["response_id"], r["region"], it.get("id"), snip.get("title"), snip.get("categoryId"),
                        *counts, snip.get("publishedAt")))
    return out


def wall_clock(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d+)?Z", text)
    return f"{m.group(1)} {m.group(2)}" if m else None


def posts(tables_dir: str) -> list[tuple]:
    out = []
    for r in rows(tables_dir, "post_pages"):
        body = json_object(r["body"])
        data = body.get("data") if body else None
        for p in data if isinstance(data, list) else []:
            pm = p.get("public_metrics") or {}
            out.append((r["page_id"], wall_clock(p.get("created_at")), p.get("text"), pm.get("like_count"), pm.get("retweet_count")))
    return out


def post_elements(tables_dir: str) -> list[dict]:
    out = []
    for r in rows(tables_dir, "post_pages"):
        body = json_object(r["body"])
        data = body.get("data") if body else None
        out.extend(p for p in (data if isinstance(data, list) else []) if isinstance(p, dict))
    return out


def utc_day(ts: dt.datetime) -> dt.date:
    return ts.astimezone(dt.timezone.utc).date()
