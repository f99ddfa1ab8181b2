"""The daily refresh and the star schema against direct computations, after stops, reruns and later days."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests import brute_archive as brute
from tests.compare import normalize, spark_rows
from tests.conftest import data_dir
from tests.test_release import Stopped, stop_before_write
from vidlake.operators import snapshots, star
from vidlake.plans import history_jobs
from vidlake.schemas import LANDING_COLUMNS
from vidlake.sinks.release import Release
from vidlake.sources.tables import landing

RUN = dt.date(2026, 10, 1)
NAMES = ("channel_handles", "channel_responses", "playlist_pages", "video_batches", "categories")


def changes_per_channel(tables, days):
    rows, failures = brute.extract(tables, RUN)
    handles = set(brute.load(tables, "channel_handles")["handle"])
    reached = {cid for cid, _, error, _ in brute.uploads(brute.load(tables, "channel_responses"), handles).values() if error is None}
    failed = {cid for _, cid, *_ in failures if cid}
    known = {d.video_id for d in days}
    out = []
    for cid in reached | {d.channel_id for d in days}:
        mine = [d for d in days if d.channel_id == cid]
        last = max((d.snapshot_date for d in mine), default=None)
        status = "unresolved" if cid not in reached else "failed" if cid in failed else "ok"
        if status != "ok":
            out.append((cid, status, last, *[None] * 5))
            continue
        then = {d.video_id: d for d in mine if d.snapshot_date == last}
        now = {}
        for row in sorted((r for r in rows if r[0] == cid), key=lambda r: r[1:3]):
            now.setdefault(row[3], row)
        both = now.keys() & then.keys()
        views = [(brute.digits(now[v][7]), brute.digits(then[v].viewCount)) for v in both]
        out.append((cid, status, last, len(now), len(now.keys() - known), len(then.keys() - now.keys()),
                    sum(now[v][4] != then[v].title for v in both), sum(a - b for a, b in views if None not in (a, b))))
    return out


def test_a_refreshed_day_is_whole_and_applied_once(spark, tmp_out, monkeypatch):
    tables = os.path.join(data_dir(), "odd")
    land = landing(spark, tables)
    expected = normalize(changes_per_channel(tables, snapshots.day_rows(land).collect()))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        stop_before_write(patch, 8)
        history_jobs.daily_refresh(spark, tables, target=tmp_out)
    for _ in range(2):
        assert spark_rows(history_jobs.daily_refresh(spark, tables, target=tmp_out)) == expected
        kept = Release(spark, tmp_out)
        together = land.unionByName(kept.read_partitions("snapshot_date", land.schema))
        assert spark_rows(kept.read("history")) == spark_rows(snapshots.scd2_history(together))
        latest = snapshots.upsert_latest_state(together)
        assert spark_rows(kept.read("latest").select(*latest.columns)) == spark_rows(latest)


def test_landed_rows_are_reduced_once_for_all_tables(spark, tmp_out, monkeypatch):
    reduce, reductions = snapshots.day_rows, []
    monkeypatch.setattr(snapshots, "day_rows", lambda *args, **options: reductions.append(1) or reduce(*args, **options))
    history_jobs._start_of_day(spark, os.path.join(data_dir(), "sf0.001"), Release(spark, tmp_out), "2026-10-01")
    assert len(reductions) == 1


def test_the_next_day_builds_on_the_refreshed_one(spark, tmp_out):
    tables = os.path.join(data_dir(), "sf0.001")
    first = history_jobs.daily_refresh(spark, tables, target=tmp_out)
    ok = {r.channel_id: r.videos for r in first.where("status = 'ok' and videos > 0").collect()}
    following = history_jobs.daily_refresh(spark, tables, "2026-10-02", tmp_out).collect()
    # The same answers on the next day: nothing is new, gone, retitled or grown.
    assert {r.channel_id: r.videos for r in following if r.prev_date == RUN} == ok != {}
    assert {(r.new_videos, r.retitled, r.view_gain) for r in following if r.prev_date == RUN} == {(0, 0, 0)}
    with pytest.raises(ValueError, match="too late"):
        history_jobs.daily_refresh(spark, tables, "2026-10-01", tmp_out)


def test_star_schema_links_every_day_row_and_keeps_its_keys(spark, tmp_out):
    source, tables, target = os.path.join(data_dir(), "odd"), f"{tmp_out}/tables", f"{tmp_out}/star"
    os.makedirs(tables)
    for name in NAMES:
        os.symlink(f"{source}/{name}.parquet", f"{tables}/{name}.parquet")
    land = landing(spark, source)
    early = F.dayofmonth("snapshot_date") < 25
    keys = {}
    for part in (early, ~early):
        land.where(part).write.mode("append").parquet(f"{tables}/landing_videos.parquet")
        rows = history_jobs.build_star_schema(spark, tables, target).collect()
        before, keys = keys, {("version", r.video_id, r.valid_from): r.version_key for r in rows}
        keys |= {("channel", r.channel_id): r.channel_key for r in rows}
        assert before.items() <= keys.items()
    assert len(set(keys.values())) == len(keys)

    days = {(d.video_id, d.snapshot_date): d for d in snapshots.day_rows(land).select(*LANDING_COLUMNS).collect()}
    titles = {cid: title for cid, _, _, title, *_ in brute.directory(source)}
    category = {vid: brute.text(item, "snippet", "categoryId") for vid, item in brute.unique_items(brute.load(source, "video_batches")).items()}
    names = dict(brute.load(source, "categories")[["category_id", "title"]].itertuples(index=False))
    want = [(*key, d.title, d.duration, d.channel_id, titles.get(d.channel_id), names.get(category.get(d.video_id)),
             *[brute.digits(c) for c in (d.viewCount, d.likeCount, d.commentCount)]) for key, d in days.items()]
    got = [(r.video_id, r.snapshot_date, r.title, r.duration, r.channel_id, r.channel_title, r.category_title, r.views, r.likes, r.comments)
           for r in rows]
    assert normalize(got) == normalize(want)


def test_keys_stay_apart_where_hashes_meet(spark):
    members = spark.range(40).select(F.when(F.col("id") > 0, F.col("id")).alias("member_id"))  # one is null
    few = star.with_keys(members.where("member_id < 20"), ["member_id"], "key", bits=6)
    given = {r.member_id: r.key for r in few.collect()}
    every = {r.member_id: r.key for r in star.with_keys(members, ["member_id"], "key", few, bits=6).collect()}
    assert len(every) == len(set(every.values())) == 40 and given.items() <= every.items()
    assert all(0 <= key < 64 for key in every.values())


def test_a_key_without_its_row_is_refused(spark):
    facts = spark.createDataFrame([(1, 1, 1), (2, 1, 1)], "version_key long, channel_key long, category_key long")
    tables = {name: spark.range(1, 3).toDF(key) for name, key in star.KEYS.items()}
    star.check_links(facts, tables, 2)
    with pytest.raises(ValueError, match="2 facts"):
        star.check_links(facts, tables, 3)
    for wrong in (tables["versions"].limit(1), tables["versions"].union(tables["versions"])):
        with pytest.raises(ValueError, match="versions"):
            star.check_links(facts, tables | {"versions": wrong}, 2)
