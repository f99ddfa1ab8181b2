-- Per channel, publish-week cohort (latest row) and snapshot date: cohort videos present that date.
WITH day AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY video_id, snapshot_date
      ORDER BY loaded_at DESC, title DESC NULLS LAST, publishedAt DESC NULLS LAST,
               duration DESC NULLS LAST, viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
               commentCount DESC NULLS LAST, channel_id DESC NULLS LAST) AS rn
    FROM landing_videos) WHERE rn = 1),
latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY snapshot_date DESC) rn FROM day) WHERE rn = 1),
cohorts AS (
  SELECT video_id, channel_id, CAST(date_trunc('week', CAST(substr(publishedAt, 1, 10) AS DATE)) AS DATE) AS cohort_week
  FROM latest
  WHERE regexp_full_match(publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
    AND TRY_CAST(replace(substr(publishedAt, 1, 19), 'T', ' ') AS TIMESTAMP) IS NOT NULL),
sizes AS (SELECT channel_id, cohort_week, count(*) AS cohort_videos FROM cohorts GROUP BY 1, 2),
present AS (
  SELECT c.channel_id, c.cohort_week, s.snapshot_date, count(*) AS present_videos
  FROM (SELECT DISTINCT video_id, snapshot_date FROM landing_videos) s JOIN cohorts c USING (video_id)
  GROUP BY 1, 2, 3)
SELECT p.channel_id, p.cohort_week, p.snapshot_date, z.cohort_videos, p.present_videos,
       p.present_videos / CAST(z.cohort_videos AS DOUBLE) AS share
FROM present p JOIN sizes z USING (channel_id, cohort_week)
