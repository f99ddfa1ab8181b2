-- Per channel and publish week (Monday, UTC): videos by their latest row's publishedAt.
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
p AS (SELECT channel_id, TRY_CAST(substr(publishedAt, 1, 10) AS DATE) AS d FROM latest
      WHERE regexp_full_match(publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
        AND TRY_CAST(replace(substr(publishedAt, 1, 19), 'T', ' ') AS TIMESTAMP) IS NOT NULL)
SELECT channel_id, CAST(date_trunc('week', d) AS DATE) AS week_start, count(*) AS uploads FROM p GROUP BY 1, 2
