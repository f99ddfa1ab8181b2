"""Streaming jobs give their batch results however the input is cut and restarted."""

import os
import re
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import normalize, spark_rows
from tests.conftest import data_dir
from vidlake.functions import day_start_micros
from vidlake.operators import metrics, snapshots, staging
from vidlake.plans import streaming_jobs as sj
from vidlake.schemas import LANDING_COLUMNS, LANDING_DDL
from vidlake.sinks.release import Release
from vidlake.sources.tables import landing
from vidlake.streaming.landing_stream import _merge_days, read_result_table


@pytest.fixture(scope="module")
def land(spark):
    return landing(spark, os.path.join(data_dir(), "odd"))


def _chunks(land, folder, parts, start, stop):
    """Write chunks [start, stop) of the rows cut by loaded_at into ``folder``, one write per chunk."""
    ordered = land.withColumn("_chunk", F.ntile(parts).over(Window.orderBy("loaded_at", "video_id")))
    for c in range(start, stop):
        ordered.where(F.col("_chunk") == c + 1).drop("_chunk").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/chunk{c:02d}")


def _run_twice(spark, land, tmp_out, job):
    src = os.path.join(tmp_out, "src")
    out = os.path.join(tmp_out, "out")
    _chunks(land, src, 6, 0, 3)
    job(spark, None, out_dir=out, source=f"{src}/chunk*/*.parquet")
    _chunks(land, src, 6, 3, 6)
    return job(spark, None, out_dir=out, source=f"{src}/chunk*/*.parquet")


def test_streaming_stage_equals_stage_wide(spark, land, tmp_out):
    got = _run_twice(spark, land, tmp_out, sj.streaming_stage_landing)
    assert spark_rows(got) == spark_rows(staging.stage_wide(land))


def test_stream_dedupe_equals_day_rows(spark, land, tmp_out):
    got = _run_twice(spark, land, tmp_out, sj.stream_dedupe_landing)
    assert spark_rows(got) == spark_rows(snapshots.day_rows(land))


def test_stream_first_seen_equals_first_rows(spark, land, tmp_out):
    got = _run_twice(spark, land, tmp_out, sj.stream_first_seen_videos)
    want = snapshots.first_rows(land).select(*got.columns)
    assert spark_rows(got) == spark_rows(want)


def direct_milestones(land):
    """Passing rows by plain loops; ties go to the greatest values, nulls lowest."""
    rows = [r for r in land.select(*LANDING_COLUMNS).collect() if r.viewCount and re.fullmatch("[0-9]+", r.viewCount)]
    out = []
    for video, group in groupby(sorted(rows, key=lambda r: r.video_id), key=lambda r: r.video_id):
        group = list(group)
        first = min(r.loaded_at for r in group)
        for milestone in (10**k for k in range(3, 19)):
            passed = [r for r in group if int(r.viewCount) >= milestone]
            if passed:
                at = min(r.loaded_at for r in passed)
                row = max((r for r in passed if r.loaded_at == at), key=lambda r: [(v is not None, v) for v in r])
                out.append((video, milestone, row.channel_id, row.title, row.snapshot_date, at, int(row.viewCount), at == first))
    return out


def test_stream_milestones_equal_a_direct_version(spark, land, tmp_out):
    got = _run_twice(spark, land, tmp_out, sj.stream_view_milestones)
    want = normalize(direct_milestones(land))
    assert len(want) > 100 and spark_rows(got) == want


def test_a_batch_touches_only_the_buckets_of_its_videos(spark, land, tmp_out):
    _chunks(land, f"{tmp_out}/src", 2, 0, 2)
    source, out = f"{tmp_out}/src/chunk*/*.parquet", f"{tmp_out}/out"
    sj.stream_view_milestones(spark, None, out_dir=out, source=source)
    before = Release(spark, f"{out}/table")
    land.where("viewCount > 1000").limit(1).write.parquet(f"{tmp_out}/src/chunk99")
    sj.stream_view_milestones(spark, None, out_dir=out, source=source)
    after = Release(spark, f"{out}/table")
    assert sum(before._parts.get(part) != found for part, found in after._parts.items()) == 1 < len(after._parts)


def test_streaming_totals_ignore_late_rows(spark, land, tmp_out):
    got = _run_twice(spark, land, tmp_out, sj.streaming_channel_daily_totals)
    on_time = land.where(F.unix_micros("loaded_at") < day_start_micros("snapshot_date") + 2 * 86_400_000_000)
    want = metrics.channel_daily_totals(on_time).select(
        "channel_id", "snapshot_date", "videos", "views", "likes", "comments")
    assert spark_rows(got) == spark_rows(want)


def test_a_replayed_batch_changes_nothing(spark, land, tmp_out):
    table = Release(spark, f"{tmp_out}/table")
    first, second = (land.where(F.crc32("title") % 2 == k) for k in (0, 1))
    for batch in (first, land.limit(0), second, first, second):
        _merge_days(batch, table)
    assert spark_rows(read_result_table(spark, tmp_out, LANDING_DDL)) == spark_rows(
        snapshots.day_rows(land.where("title is not null")))
