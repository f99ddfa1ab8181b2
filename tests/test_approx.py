"""Approximate jobs stay within their stated error bounds."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vidlake.functions import count_value, duration_seconds, is_time_only
from vidlake.operators.metrics import approx_distinct_videos_per_channel
from vidlake.operators.snapshots import day_rows, latest_rows
from vidlake.plans import landing_reports as lr
from vidlake.sources.tables import landing


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return os.path.join(data_dir(), request.param)


def _within_rank(values, estimate, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tol * n


def test_distinct_videos_within_five_percent(spark, tables):
    got = {(r[0], r[1]): r[3] for r in lr.approx_distinct_videos_per_channel(spark, tables).collect()}
    exact = landing(spark, tables).groupBy("channel_id", "snapshot_date").agg(F.count_distinct("video_id")).collect()
    assert len(got) == len(exact)
    for c, d, n in exact:
        assert abs(got[(c, d)] - n) <= 0.05 * n


def test_duration_quantiles_within_rank_error(spark, tables):
    latest = latest_rows(landing(spark, tables)).where(is_time_only("duration"))
    secs = {}
    for c, s in latest.select("channel_id", duration_seconds("duration")).collect():
        secs.setdefault(c, []).append(s)
    for r in lr.approx_duration_quantiles(spark, tables).collect():
        assert r["videos"] == len(secs[r["channel_id"]])
        assert _within_rank(secs[r["channel_id"]], r["p50"], 0.5)
        assert _within_rank(secs[r["channel_id"]], r["p90"], 0.9)


def test_view_quantiles_within_rank_error(spark, tables):
    days = day_rows(landing(spark, tables)).select("snapshot_date", count_value("viewCount").alias("v"))
    views = {}
    for d, v in days.where("v IS NOT NULL").collect():
        views.setdefault(d, []).append(v)
    for r in lr.approx_view_quantiles_by_date(spark, tables).collect():
        vals = views[r["snapshot_date"]]
        assert r["videos"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _within_rank(vals, r[col], q), (r["snapshot_date"], col)


def test_distinct_videos_of_small_channels_are_exact(spark):
    rows = spark.range(24_000).select(
        (F.col("id") % 2000).cast("string").alias("channel_id"), F.lit("2026-09-30").cast("date").alias("snapshot_date"),
        F.col("id").cast("string").alias("video_id"))
    got = approx_distinct_videos_per_channel(rows.union(rows))
    assert got.where("approx_videos <> 12 or rows <> 24").isEmpty()
