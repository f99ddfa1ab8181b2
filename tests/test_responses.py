"""Decoding of video lookups on made-up bodies: absent versus null keys, cut-off JSON."""

import datetime as dt
import json

import pytest

from vidlake.operators.responses import flatten_video_batches


def _item(vid, drop=(), title="T", stats=None):
    item = {"kind": "media#video", "id": vid,
            "snippet": {"publishedAt": "2026-01-01T00:00:00Z", "title": title, "channelId": "UC1"},
            "contentDetails": {"duration": "PT1M"},
            "statistics": {"viewCount": "10", "likeCount": "2", "commentCount": "1"} if stats is None else stats}
    for path in drop:
        parent = item
        *head, last = path
        for k in head:
            parent = parent[k]
        del parent[last]
    return item


def _frame(spark, bodies):
    # Made-up archive rows for the test; the last status-200 row per request wins.
    rows = [(i + 1, req, dt.datetime(2026, 10, 1, 0, i), status, body)
            for i, (req, status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, request_ids string, fetched_at timestamp, "
                                       "status int, body string")


def test_flatten_null_and_absent_fields(spark):
    bodies = [
        ("a,b", 200, json.dumps({"items": [_item("a", stats={}), _item("b", title=None)]})),
        ("c", 200, json.dumps({"items": [_item("c", drop=[("snippet", "title")])]})),
        ("d", 200, json.dumps({"items": [_item("d")]})[:40]),
        ("e", 500, None),
        ("e", 200, json.dumps({"kind": "media#videoListResponse"})),
        ("f", 200, json.dumps({"items": [_item("f", drop=[("statistics", "likeCount")])]})),
    ]
    rows, quarantine = flatten_video_batches(_frame(spark, bodies))
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        ("a,b", 0, "a", "T", "2026-01-01T00:00:00Z", "PT1M", None, None, None),
        ("a,b", 1, "b", None, "2026-01-01T00:00:00Z", "PT1M", "10", "2", "1"),
        ("f", 0, "f", "T", "2026-01-01T00:00:00Z", "PT1M", "10", None, "1"),
    ]
    assert sorted((r["request_ids"], r["reason"]) for r in quarantine.collect()) == [
        ("c", "missing_field"), ("d", "malformed")]


def test_strict_flatten_fails_even_under_count(spark):
    bodies = [("c", 200, json.dumps({"items": [_item("c", drop=[("statistics",)])]}))]
    rows, _ = flatten_video_batches(_frame(spark, bodies), strict=True)
    with pytest.raises(Exception, match="unusable response"):
        rows.count()
