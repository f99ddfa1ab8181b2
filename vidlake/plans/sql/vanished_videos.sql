-- Videos whose channel has snapshot dates after the video's last date.
WITH day AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY video_id, snapshot_date
      ORDER BY loaded_at DESC, title DESC NULLS LAST, publishedAt DESC NULLS LAST,
               duration DESC NULLS LAST, viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
               commentCount DESC NULLS LAST, channel_id DESC NULLS LAST) AS rn
    FROM landing_videos) WHERE rn = 1
), latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY snapshot_date DESC) AS rn
    FROM day) WHERE rn = 1
),
cd AS (SELECT DISTINCT channel_id, snapshot_date FROM landing_videos)
SELECT l.video_id, l.channel_id, l.snapshot_date AS last_date, min(cd.snapshot_date) AS next_channel_date,
       CAST(count(*) AS INTEGER) AS later_snapshots, CASE WHEN regexp_full_match(l.viewCount, '[0-9]+') THEN TRY_CAST(l.viewCount AS BIGINT) END AS last_views
FROM latest l JOIN cd ON cd.channel_id = l.channel_id AND cd.snapshot_date > l.snapshot_date
GROUP BY l.video_id, l.channel_id, l.snapshot_date, l.viewCount
