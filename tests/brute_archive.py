"""Serial, single-process versions of the archive jobs, for checking the Spark jobs.

They walk each playlist page by page and each batch in order, the way a
one-channel extraction script does, over pandas copies of the small test tables.
"""

from __future__ import annotations

import json
import math
import re

import pandas as pd

DIGITS = re.compile(r"[0-9]+")


def load(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def parse_object(body):
    body = _none(body)
    if body is None or not re.match(r"[ \t\r\n]*\{", body):
        return None
    try:
        v = json.loads(body)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


_MISSING = object()


def get(obj, *path):
    cur = obj
    for p in path:
        if isinstance(cur, dict) and p in cur:
            cur = cur[p]
        else:
            return _MISSING
    return cur


def text(obj, *path):
    v = get(obj, *path)
    if v is _MISSING or v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def items(obj):
    v = get(obj, "items")
    return v if isinstance(v, list) else []


def latest_ok(df: pd.DataFrame, keys: list[str]) -> dict:
    ok = df[df["status"] == 200]
    out = {}
    for row in ok.itertuples(index=False):
        key = tuple(_none(getattr(row, k)) for k in keys)
        rank = (row.fetched_at, row.response_id)
        if key not in out or rank > out[key][0]:
            out[key] = (rank, row)
    return {k: v[1] for k, v in out.items()}


def uploads(channel_responses: pd.DataFrame, handles=None) -> dict:
    chosen = latest_ok(channel_responses, ["request_handle"])
    if handles is None:
        handles = set(channel_responses["request_handle"])
    result = {}
    for h in handles:
        row = chosen.get((h,))
        if row is None:
            result[h] = (None, None, "no_response", None)
            continue
        v = parse_object(row.body)
        if v is None:
            result[h] = (None, None, "malformed", None)
            continue
        its = items(v)
        if not its:
            result[h] = (None, None, "no_items", None)
            continue
        cid = text(its[0], "id")
        pid = text(its[0], "contentDetails", "relatedPlaylists", "uploads")
        if cid is None or pid is None:
            result[h] = (None, None, "missing_field", None)
            continue
        result[h] = (cid, pid, None, (row.fetched_at, row.response_id))
    return result


def walk(playlist_pages: pd.DataFrame) -> dict:
    """Per playlist: (complete, reason, pages, listed, video_ids, reached_tokens)."""
    chosen = latest_ok(playlist_pages, ["playlist_id", "page_token"])
    out = {}
    for pl in set(playlist_pages["playlist_id"]):
        token, seen, ids, pages = None, set(), [], 0
        reached = [None]
        reason = None
        while True:
            row = chosen.get((pl, token))
            if row is None:
                reason = "missing_page"
                break
            v = parse_object(row.body)
            if v is None:
                reason = "malformed"
                break
            its = items(v)
            if any(get(it, "contentDetails", "videoId") is _MISSING for it in its):
                reason = "missing_video_id"
                break
            pages += 1
            ids.extend(text(it, "contentDetails", "videoId") for it in its)
            seen.add(token)
            nxt = text(v, "nextPageToken")
            if nxt is None:
                break
            if nxt in seen:
                reason = "repeated_token"
                break
            token = nxt
            reached.append(token)
        out[pl] = (reason is None, reason, pages, len(ids), ids, set(reached))
    return out


def positions(walked: dict) -> list[tuple]:
    rows = []
    for pl, (complete, _, _, _, ids, _) in walked.items():
        if complete:
            rows.extend((pl, i, vid) for i, vid in enumerate(ids))
    return rows


def batches(walked: dict, size: int = 50) -> list[tuple]:
    rows = []
    for pl, (complete, _, _, _, ids, _) in walked.items():
        if complete:
            for b in range(0, len(ids), size):
                chunk = ids[b:b + size]
                rows.append((pl, b // size, ",".join(x or "" for x in chunk), len(chunk)))
    return rows


REQUIRED = [("id",), ("snippet", "title"), ("snippet", "publishedAt"), ("contentDetails", "duration"),
            ("statistics",)]


def video_reason(row):
    v = parse_object(row.body)
    if v is None:
        return "malformed", []
    its = items(v)
    if any(get(it, *p) is _MISSING for it in its for p in REQUIRED):
        return "missing_field", its
    return None, its


def landing_fields(it):
    return (text(it, "id"), text(it, "snippet", "title"), text(it, "snippet", "publishedAt"),
            text(it, "contentDetails", "duration"), text(it, "statistics", "viewCount"),
            text(it, "statistics", "likeCount"), text(it, "statistics", "commentCount"))


def flatten(video_batches: pd.DataFrame) -> list[tuple]:
    rows = []
    for (rid,), row in latest_ok(video_batches, ["request_ids"]).items():
        reason, its = video_reason(row)
        if reason is None:
            rows.extend((rid, i, *landing_fields(it)) for i, it in enumerate(its))
    return rows


def extract(tables_dir: str, run_date):
    handles = set(load(tables_dir, "channel_handles")["handle"])
    resolved = uploads(load(tables_dir, "channel_responses"), handles)
    walked = walk(load(tables_dir, "playlist_pages"))
    vids = latest_ok(load(tables_dir, "video_batches"), ["request_ids"])
    channels = {}
    for h, (cid, pid, err, rank) in resolved.items():
        if err is None:
            cur = channels.get(cid)
            if cur is None or rank > cur[0]:
                channels[cid] = (rank, pid, cur[2] if cur else set())
            channels[cid][2].add(h)
    rows, failures = [], []
    for h, (cid, pid, err, rank) in resolved.items():
        if err is not None:
            failures.append((h, None, "channel", err))
    for cid, (_, pid, hs) in channels.items():
        complete, reason, _, _, ids, _ = walked.get(pid, (False, "missing_page", 0, 0, [], set()))
        fail = None
        out = []
        if not complete:
            fail = ("pages", {"missing_page": "no_response", "malformed": "malformed",
                              "repeated_token": "repeated_token", "missing_video_id": "missing_field"}[reason])
        else:
            for b in range(0, len(ids), 50):
                key = ",".join(x or "" for x in ids[b:b + 50])
                row = vids.get((key,))
                if row is None:
                    fail = ("videos", "no_response")
                    break
                r, its = video_reason(row)
                if r is not None:
                    fail = ("videos", r)
                    break
                out.extend((cid, b // 50, i, *landing_fields(it), run_date) for i, it in enumerate(its))
        if fail:
            failures.extend((h, cid, *fail) for h in hs)
        else:
            rows.extend(out)
    return rows, failures


def unique_items(video_batches: pd.DataFrame) -> dict:
    """video_id -> (item, fetched_at, response_id, item_no) from usable responses, latest first."""
    best = {}
    for (rid,), row in latest_ok(video_batches, ["request_ids"]).items():
        reason, its = video_reason(row)
        if reason is not None:
            continue
        for i, it in enumerate(its):
            vid = text(it, "id")
            rank = (row.fetched_at, row.response_id, -i)
            if vid not in best or rank > best[vid][0]:
                best[vid] = (rank, it)
    return {vid: it for vid, (rank, it) in best.items()}


def digits(v):
    return int(v) if isinstance(v, str) and DIGITS.fullmatch(v) else None


def category_totals(video_batches, categories):
    names = dict(zip(categories["category_id"], categories["title"]))
    out = {}
    for vid, it in unique_items(video_batches).items():
        cat = text(it, "snippet", "categoryId")
        vids, views = out.get(cat, (set(), 0))
        vids.add(vid)
        out[cat] = (vids, views + (digits(text(it, "statistics", "viewCount")) or 0))
    return [(c, names.get(c), len(v), n) for c, (v, n) in out.items()]


def tag_counts(video_batches):
    out = {}
    for vid, it in unique_items(video_batches).items():
        tags = get(it, "snippet", "tags")
        if not isinstance(tags, list):
            continue
        norm = {t.strip().lower() for t in tags if isinstance(t, str)} - {""}
        for t in norm:
            vids, chans = out.setdefault(t, (set(), set()))
            vids.add(vid)
            chans.add(text(it, "snippet", "channelId"))
    return [(t, len(v), len({c for c in ch if c is not None})) for t, (v, ch) in out.items()]


def duplicates(walked):
    out = {}
    for pl, vid_pos in ((pl, (vid, i)) for pl, i, vid in positions(walked)):
        out.setdefault((pl, vid_pos[0]), []).append(vid_pos[1])
    return [(pl, vid, len(p), min(p), max(p)) for (pl, vid), p in out.items() if len(p) >= 2]


def unreturned(walked, video_batches):
    chosen = latest_ok(video_batches, ["request_ids"])
    out = []
    for pl, (complete, _, _, _, ids, _) in walked.items():
        if not complete:
            continue
        for b in range(0, len(ids), 50):
            key = ",".join(x or "" for x in ids[b:b + 50])
            row = chosen.get((key,))
            if row is None:
                continue
            v = parse_object(row.body)
            if v is None:
                continue
            returned = {text(it, "id") for it in items(v)}
            out.extend((pl, b + i, vid, b // 50) for i, vid in enumerate(ids[b:b + 50]) if vid not in returned)
    return out


def resolved_channels(channel_responses):
    """channel_id -> (playlist_id from the latest resolving lookup, set of handles)."""
    out = {}
    for h, (cid, pid, err, rank) in uploads(channel_responses).items():
        if err is None:
            cur = out.get(cid)
            if cur is None or rank > cur[0]:
                out[cid] = (rank, pid, (cur[2] if cur else set()))
            out[cid][2].add(h)
    return {c: (pid, hs) for c, (_, pid, hs) in out.items()}


def budget(tables_dir):
    ch = load(tables_dir, "channel_responses")
    pages = load(tables_dir, "playlist_pages")
    vids = load(tables_dir, "video_batches")
    walked = walk(pages)
    page_rows = pages.groupby(["playlist_id", pages["page_token"].fillna("<null-token>")]).size().to_dict()
    vid_rows = vids.groupby("request_ids").size().to_dict()
    ch_rows = ch.groupby("request_handle").size().to_dict()
    batch_keys = {}
    for pl, b, key, _ in batches(walked):
        batch_keys.setdefault(pl, set()).add(key)
    out = []
    for cid, (pid, hs) in resolved_channels(ch).items():
        _, reason, n_pages, listed, ids, reached = walked.get(pid, (False, "missing_page", 0, 0, [], {None}))
        reached = set(reached)
        stored = sum(ch_rows.get(h, 0) for h in hs)
        stored += sum(page_rows.get((pid, "<null-token>" if t is None else t), 0) for t in reached)
        stored += sum(vid_rows.get(k, 0) for k in batch_keys.get(pid, ()))
        out.append((cid, len(hs), n_pages, listed, len(hs) + n_pages + -(-listed // 50), stored))
    return out


def directory(tables_dir):
    ch = load(tables_dir, "channel_responses")
    vb = load(tables_dir, "video_batches")
    land = load(tables_dir, "landing_videos")
    chosen = latest_ok(vb, ["request_ids"])
    meta = {}
    for (rid,), row in chosen.items():
        reason, its = video_reason(row)
        if reason is None:
            for i, it in enumerate(its):
                meta.setdefault(text(it, "id"), []).append(((row.fetched_at, row.response_id, -i), it))
    best = {vid: max(v, key=lambda x: x[0]) for vid, v in meta.items()}
    out = []
    for cid, (pid, hs) in resolved_channels(ch).items():
        mine = [(rank, it) for vid, (rank, it) in best.items() if text(it, "snippet", "channelId") == cid]
        title = text(max(mine, key=lambda x: x[0])[1], "snippet", "channelTitle") if mine else None
        landed = land[land["channel_id"] == cid]["video_id"].nunique()
        out.append((cid, pid, sorted(hs), title, len(mine), landed))
    return out
