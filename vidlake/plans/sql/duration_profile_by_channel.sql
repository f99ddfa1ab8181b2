-- Per channel, latest row per video: kept and dropped durations and seconds statistics.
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
s AS (SELECT channel_id, starts_with(duration, 'PT') AS kept,
             CASE WHEN starts_with(duration, 'PT') THEN (CASE WHEN regexp_extract(duration, '([0-9]+)H', 1) = '' THEN 0 ELSE CAST(regexp_extract(duration, '([0-9]+)H', 1) AS BIGINT) END * 3600 + CASE WHEN regexp_extract(duration, '([0-9]+)M', 1) = '' THEN 0 ELSE CAST(regexp_extract(duration, '([0-9]+)M', 1) AS BIGINT) END * 60 + CASE WHEN regexp_extract(duration, '([0-9]+)S', 1) = '' THEN 0 ELSE CAST(regexp_extract(duration, '([0-9]+)S', 1) AS BIGINT) END) END AS secs FROM latest),
o AS (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY secs) AS pos,
             count(secs) OVER (PARTITION BY channel_id) AS n FROM s)
SELECT channel_id, count(secs) AS videos, count(*) FILTER (WHERE kept IS NOT TRUE) AS dropped,
       CAST(sum(secs) AS BIGINT) AS sum_seconds, min(secs) AS min_seconds, max(secs) AS max_seconds,
       avg(secs) AS avg_seconds,
       max(CASE WHEN secs IS NOT NULL AND pos = CAST(ceil(n / 2.0) AS BIGINT) THEN secs END) AS median_seconds
FROM o GROUP BY channel_id
