"""Comparisons of videos with their channel, and the purge, against direct versions over plain rows."""

import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from tests.compare import normalize, spark_rows
from tests.conftest import data_dir
from vidlake.operators import snapshots
from vidlake.operators.comparisons import retitle_effect, upload_vs_previous
from vidlake.plans import landing_reports, table_jobs
from vidlake.schemas import LANDING_COLUMNS, LANDING_DDL
from vidlake.sinks.release import Release
from vidlake.sources.tables import landing


def _views(row):
    return int(row.viewCount) if row.viewCount and re.fullmatch("[0-9]+", row.viewCount) else None


def _days_by_video(land):
    videos = defaultdict(list)
    for row in snapshots.day_rows(land).collect():
        videos[row.video_id].append(row)
    return {video: sorted(rows, key=lambda r: r.snapshot_date) for video, rows in videos.items()}


def _published(text):
    try:
        return dt.datetime.fromisoformat(text) if text and text.endswith("Z") and text[10] == "T" else None
    except ValueError:
        return None


def direct_upload_ranks(land):
    first_date = min(r[0] for r in land.select("snapshot_date").distinct().collect())
    videos = {}
    for video, rows in _days_by_video(land).items():
        published = _published(rows[-1].publishedAt)
        points = {(r.snapshot_date - published.date()).days: _views(r) for r in rows if _views(r) is not None} if published else {}
        if points:
            videos[video] = (rows[-1].channel_id, published, points)
    out = []
    for video, (channel, published, points) in videos.items():
        if published.date() < first_date:
            continue
        age = max(points)
        before = sorted(((p, v, o[age]) for v, (c, p, o) in videos.items()
                         if c == channel and (p, v) < (published, video) and age in o), reverse=True)[:10]
        views = [v for *_, v in before]
        out.append((video, channel, age, points[age], len(views), 1 + sum(v > points[age] for v in views),
                    float(median(views)) if views else None))
    return out


def direct_retitle_effects(land):
    points = {v: [r for r in rows if r.title is not None and _views(r) is not None] for v, rows in _days_by_video(land).items()}
    constant = [{(r.channel_id, r.snapshot_date): _views(r) for r in rows} for rows in points.values() if len({r.title for r in rows}) == 1]

    def growth(first, last, days):
        return (math.log1p(last) - math.log1p(first)) / days if days else None

    out = []
    for video, rows in points.items():
        cuts = [0, *(i for i in range(1, len(rows)) if rows[i].title != rows[i - 1].title), len(rows)]
        for start, cut, end in zip(cuts, cuts[1:-1], cuts[2:]):
            values = []
            for a, b in ((rows[start], rows[cut - 1]), (rows[cut], rows[end - 1])):
                days = (b.snapshot_date - a.snapshot_date).days
                ends = [(rows[cut].channel_id, r.snapshot_date) for r in (a, b)]
                peers = [growth(p[ends[0]], p[ends[1]], days) for p in constant if days and ends[0] in p and ends[1] in p]
                values.append((growth(_views(a), _views(b), days), mean(peers) if peers else None))
            (before, peer_before), (after, peer_after) = values
            known = None not in (before, after, peer_before, peer_after)
            out.append((video, rows[cut].snapshot_date, rows[cut].channel_id, rows[cut - 1].title, rows[cut].title, before, after,
                        peer_before, peer_after, (after - before) - (peer_after - peer_before) if known else None))
    return out


def crowded(spark):
    """Made-up landing rows of two channels with equal publish times, equal views, gaps, hidden counters and many new titles."""
    rows = []
    for i in range(60):
        published = dt.datetime(2026, 9, 10 + i % 4 * 3, 23, 59) + dt.timedelta(minutes=i // 20)
        for day in range(1, 9):
            if (i * day) % 7 == 3:
                continue
            at = dt.date(2026, 9, 16) + dt.timedelta(days=day)
            views = None if (i + day) % 11 == 0 else str((i % 5) * 10 + day * (i % 3))
            title = f"title {(i * day) // 40 if i % 3 else 0}" if (i + day) % 13 else None
            rows.append((f"v{i:02d}", title, published.isoformat() + "Z" if i != 7 else "2026-09-31T00:00:00Z", "PT1M", views, "1", "1",
                         f"c{(i + (day > 6) * (i % 9 == 0)) % 2}", at, dt.datetime(2026, 9, 30, 1)))
    return spark.createDataFrame(rows, LANDING_DDL)


@pytest.mark.parametrize("source", ["odd", "crowded"])
def test_comparisons_equal_direct_versions(spark, source):
    land = crowded(spark) if source == "crowded" else landing(spark, os.path.join(data_dir(), "odd"))
    ranks, effects = direct_upload_ranks(land), direct_retitle_effects(land)
    assert len(ranks) > 20 and len(effects) > 20
    assert spark_rows(upload_vs_previous(land)) == normalize(ranks)
    assert spark_rows(retitle_effect(land)) == normalize(effects)
    assert upload_vs_previous(land.limit(0)).count() == retitle_effect(land.limit(0)).count() == 0


def test_comparisons_do_not_gather_videos(spark):
    tables = os.path.join(data_dir(), "sf0.001")
    plan = landing_reports.upload_vs_previous_ten(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and re.search(r"hashpartitioning\(channel_id#\d+, age_days#\d+", plan)


def direct_unavailable(batches):
    latest = {}
    for row in sorted((r for r in batches.collect() if r.status == 200), key=lambda r: (r.fetched_at, r.response_id)):
        latest[row.request_ids] = row.body
    asked, returned = set(), set()
    for ids, body in latest.items():
        try:
            items = json.loads(body).get("items")
        except (ValueError, AttributeError, TypeError):
            continue
        if isinstance(items, list):
            asked |= set(ids.split(","))
            returned |= {item.get("id") for item in items}
    return asked - returned


def test_purge_deletes_unavailable_videos_once(spark, tmp_out):
    source = os.path.join(data_dir(), "odd")
    land = landing(spark, source)
    batches = spark.read.parquet(f"{source}/video_batches.parquet")
    gone = direct_unavailable(batches)
    rows = land.select(*LANDING_COLUMNS).collect()
    deleted = Counter(r.video_id for r in rows if r.video_id in gone)
    assert deleted
    kept = normalize([r for r in rows if r.video_id not in gone])
    target = f"{tmp_out}/purged"
    assert spark_rows(table_jobs.purge_unavailable_videos(spark, source, target)) == kept
    assert dict(table_jobs.purged_videos(spark, target).collect()) == deleted
    before = Release(spark, target)
    assert spark_rows(table_jobs.purge_unavailable_videos(spark, source, target)) == kept
    assert Release(spark, target).number == before.number  # nothing was written

    # A made-up answer without items makes one more video unavailable: only its dates are written again.
    victim = next(r.video_id for r in rows if r.video_id not in gone)
    returned = batches.where(~F.col("request_ids").contains(victim) & ~F.coalesce(F.col("body").contains(victim), F.lit(False)))
    answer = spark.createDataFrame([(10**9, victim, dt.datetime(2026, 10, 2), 200, '{"items": []}')], batches.schema)
    tables = f"{tmp_out}/tables"
    returned.unionByName(answer).write.parquet(f"{tables}/video_batches.parquet")
    land.write.parquet(f"{tables}/landing_videos.parquet")
    gone = direct_unavailable(returned.unionByName(answer))
    after = table_jobs.purge_unavailable_videos(spark, tables, target)
    assert spark_rows(after) == normalize([r for r in rows if r.video_id not in gone])
    touched = {f"snapshot_date={r.snapshot_date}" for r in rows if (r.video_id in gone) != (r.video_id in deleted)}
    written = {part for part, found in Release(spark, target)._parts.items() if before._parts.get(part) != found}
    assert written == touched | {"purged"}
