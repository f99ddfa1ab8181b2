-- Videos published on or after the first snapshot date: views at first landing and at the latest snapshot.
WITH day AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY video_id, snapshot_date
      ORDER BY loaded_at DESC, title DESC NULLS LAST, publishedAt DESC NULLS LAST,
               duration DESC NULLS LAST, viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
               commentCount DESC NULLS LAST, channel_id DESC NULLS LAST) AS rn
    FROM landing_videos) WHERE rn = 1),
firsts AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY snapshot_date) rn FROM day) WHERE rn = 1),
lasts AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY snapshot_date DESC) rn FROM day) WHERE rn = 1),
p AS (
  SELECT f.*, CASE WHEN regexp_full_match(f.publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
      THEN TRY_CAST(replace(replace(f.publishedAt, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS pub
  FROM firsts f)
SELECT p.video_id, p.channel_id, p.pub AS published_at, p.snapshot_date AS first_date,
  CASE WHEN regexp_full_match(p.viewCount, '[0-9]+') THEN TRY_CAST(p.viewCount AS BIGINT) END AS first_views,
  (epoch_us(p.loaded_at) - epoch_us(p.pub)) / 3600000000.0 AS hours_live,
  l.snapshot_date AS latest_date,
  CASE WHEN regexp_full_match(l.viewCount, '[0-9]+') THEN TRY_CAST(l.viewCount AS BIGINT) END AS latest_views
FROM p JOIN lasts l USING (video_id)
WHERE p.pub IS NOT NULL AND p.pub >= CAST((SELECT min(snapshot_date) FROM landing_videos) AS TIMESTAMP)
