"""Archive jobs against serial brute-force walks of the same tables."""

import datetime as dt
import os

import pytest

from tests import brute_archive as brute
from tests.compare import normalize, spark_rows
from tests.conftest import data_dir
from vidlake.plans import archive_reports as ar
from vidlake.plans import table_jobs

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def tables(request):
    return os.path.join(data_dir(), request.param)


def test_uploads_playlists(spark, tables):
    want = brute.uploads(brute.load(tables, "channel_responses"))
    expected = normalize([(h, c, p, e) for h, (c, p, e, _) in want.items()])
    assert spark_rows(ar.uploads_playlists(spark, tables)) == expected


def test_chain_status_and_positions(spark, tables):
    walked = brute.walk(brute.load(tables, "playlist_pages"))
    status = spark_rows(ar.playlist_chain_status(spark, tables).drop("orphan_pages"))
    assert status == normalize([(pl, c, r, p, n) for pl, (c, r, p, n, _, _) in walked.items()])
    got = spark_rows(ar.playlist_video_positions(spark, tables).drop("page_no"))
    assert got == normalize(brute.positions(walked))


def test_orphan_pages(spark, tables):
    pages = brute.load(tables, "playlist_pages")
    walked = brute.walk(pages)
    want = []
    for pl, (_, _, _, _, _, reached) in walked.items():
        tokens = {t for t in pages[pages["playlist_id"] == pl]["page_token"] if t is not None}
        want.append((pl, len(tokens - reached)))
    got = spark_rows(ar.playlist_chain_status(spark, tables).select("playlist_id", "orphan_pages"))
    assert got == normalize(want)


def test_video_id_batches(spark, tables):
    walked = brute.walk(brute.load(tables, "playlist_pages"))
    assert spark_rows(ar.video_id_batches(spark, tables)) == normalize(brute.batches(walked))


def test_flatten_video_batches(spark, tables):
    want = brute.flatten(brute.load(tables, "video_batches"))
    assert spark_rows(ar.flatten_video_batches(spark, tables)) == normalize(want)


def test_extract_landing_and_failures(spark, tables):
    rows, failures = brute.extract(tables, dt.date(2026, 10, 1))
    assert spark_rows(table_jobs.extract_landing(spark, tables)) == normalize(rows)
    assert spark_rows(table_jobs.extract_failures(spark, tables)) == normalize(failures)


def test_duplicate_listings(spark, tables):
    walked = brute.walk(brute.load(tables, "playlist_pages"))
    assert spark_rows(ar.duplicate_listings(spark, tables)) == normalize(brute.duplicates(walked))


def test_unreturned_video_ids(spark, tables):
    walked = brute.walk(brute.load(tables, "playlist_pages"))
    want = brute.unreturned(walked, brute.load(tables, "video_batches"))
    assert spark_rows(ar.unreturned_video_ids(spark, tables)) == normalize(want)


def test_category_view_totals(spark, tables):
    want = brute.category_totals(brute.load(tables, "video_batches"), brute.load(tables, "categories"))
    assert spark_rows(ar.category_view_totals(spark, tables)) == normalize(want)


def test_tag_frequency(spark, tables):
    want = brute.tag_counts(brute.load(tables, "video_batches"))
    assert spark_rows(ar.tag_frequency(spark, tables)) == normalize(want)


def test_decode_video_items(spark, tables):
    want = []
    for vid, it in brute.unique_items(brute.load(tables, "video_batches")).items():
        tags = brute.get(it, "snippet", "tags")
        desc = brute.text(it, "snippet", "description")
        lic = brute.get(it, "contentDetails", "licensedContent")
        want.append((vid, brute.text(it, "snippet", "channelId"), brute.text(it, "snippet", "categoryId"),
                     tags if isinstance(tags, list) else None,
                     brute.text(it, "snippet", "liveBroadcastContent"),
                     brute.text(it, "snippet", "defaultAudioLanguage"),
                     brute.text(it, "contentDetails", "definition"), brute.text(it, "contentDetails", "caption"),
                     lic if isinstance(lic, bool) else None,
                     brute.text(it, "snippet", "thumbnails", "high", "url"),
                     len(desc) if desc is not None else None,
                     brute.digits(brute.text(it, "statistics", "favoriteCount"))))
    assert spark_rows(ar.decode_video_items(spark, tables)) == normalize(want)


def test_request_budget(spark, tables):
    assert spark_rows(ar.request_budget(spark, tables)) == normalize(brute.budget(tables))


def test_channel_directory(spark, tables):
    assert spark_rows(ar.channel_directory(spark, tables)) == normalize(brute.directory(tables))


def test_normalize_handles(spark, tables):
    handles = brute.load(tables, "channel_handles")
    resolved = brute.uploads(brute.load(tables, "channel_responses"))
    groups = {}
    for h, added in zip(handles["handle"], handles["added_at"]):
        canon = h.strip()
        canon = (canon[1:] if canon.startswith("@") else canon).lower()
        g = groups.setdefault(canon, {"variants": set(), "rows": 0, "first": added, "ids": set()})
        g["variants"].add(h)
        g["rows"] += 1
        g["first"] = min(g["first"], added)
        cid = resolved.get(h, (None,))[0]
        if cid is not None:
            g["ids"].add(cid)
    want = [(c, len(g["variants"]), g["rows"], g["first"].to_pydatetime(), sorted(g["ids"]), bool(g["ids"]))
            for c, g in groups.items()]
    assert spark_rows(ar.normalize_handles(spark, tables)) == normalize(want)


def test_run_vs_last_snapshot(spark, tables):
    rows, _ = brute.extract(tables, dt.date(2026, 10, 1))
    land = brute.load(tables, "landing_videos")
    run = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2])):
        run.setdefault((r[0], r[3]), brute.digits(r[7]))
    want = []
    for cid in {c for c, _ in run}:
        mine = land[land["channel_id"] == cid]
        last_date = mine["snapshot_date"].max() if len(mine) else None
        last = {}
        if last_date is not None:
            day = mine[mine["snapshot_date"] == last_date]
            for rec in day.to_dict("records"):
                key = (rec["loaded_at"], [(v is not None, v or "") for v in
                       [rec[c] for c in ["title", "publishedAt", "duration", "viewCount", "likeCount",
                                         "commentCount", "channel_id"]]])
                if rec["video_id"] not in last or key > last[rec["video_id"]][0]:
                    last[rec["video_id"]] = (key, brute.digits(rec["viewCount"]))
        vids = {v for c, v in run if c == cid} | set(last)
        for v in vids:
            in_run, in_last = (cid, v) in run, v in last
            status = "both" if in_run and in_last else ("new" if in_run else "gone")
            want.append((cid, v, status, last_date, run.get((cid, v)), last[v][1] if in_last else None))
    assert spark_rows(ar.run_vs_last_snapshot(spark, tables)) == normalize(want)


def test_category_daily_views(spark, tables):
    from tests.compare import duck, duck_rows

    cats = {vid: brute.text(it, "snippet", "categoryId")
            for vid, it in brute.unique_items(brute.load(tables, "video_batches")).items()}
    con = duck(tables)
    con.execute("CREATE TABLE video_category (video_id VARCHAR, category_id VARCHAR)")
    con.executemany("INSERT INTO video_category VALUES (?, ?)", list(cats.items()))
    sql = """
    WITH day AS (
      SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, snapshot_date ORDER BY loaded_at DESC,
        title DESC NULLS LAST, publishedAt DESC NULLS LAST, duration DESC NULLS LAST, viewCount DESC NULLS LAST,
        likeCount DESC NULLS LAST, commentCount DESC NULLS LAST, channel_id DESC NULLS LAST) rn
        FROM landing_videos) WHERE rn = 1)
    SELECT vc.category_id, c.title, d.snapshot_date, count(*) AS videos,
      CAST(coalesce(sum(CASE WHEN regexp_full_match(d.viewCount, '[0-9]+') THEN TRY_CAST(d.viewCount AS BIGINT) END), 0)
           AS BIGINT) AS views
    FROM day d LEFT JOIN video_category vc USING (video_id) LEFT JOIN categories c ON c.category_id = vc.category_id
    GROUP BY 1, 2, 3
    """
    assert spark_rows(ar.category_daily_views(spark, tables)) == duck_rows(con, sql)
