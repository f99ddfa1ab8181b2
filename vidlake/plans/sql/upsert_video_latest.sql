-- Per video: its latest day row, first date and number of dates seen.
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
s AS (SELECT video_id, min(snapshot_date) AS first_seen, CAST(count(*) AS INTEGER) AS snapshots FROM day GROUP BY 1)
SELECT l.video_id, l.title, l.publishedAt, l.duration, l.viewCount, l.likeCount, l.commentCount, l.channel_id, l.loaded_at,
       l.snapshot_date AS last_date, s.first_seen, s.snapshots
FROM latest l JOIN s USING (video_id)
