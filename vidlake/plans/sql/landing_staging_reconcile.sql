-- Per date: landed, staged and dropped rows, staged seconds, distinct videos and channels.
SELECT snapshot_date, count(*) AS landed,
  count(*) FILTER (WHERE starts_with(duration, 'PT')) AS staged,
  count(*) FILTER (WHERE starts_with(duration, 'PT') IS NOT TRUE) AS dropped,
  CAST(coalesce(sum(CASE WHEN starts_with(duration, 'PT') THEN (CASE WHEN regexp_extract(duration, '([0-9]+)H', 1) = '' THEN 0 ELSE CAST(regexp_extract(duration, '([0-9]+)H', 1) AS BIGINT) END * 3600 + CASE WHEN regexp_extract(duration, '([0-9]+)M', 1) = '' THEN 0 ELSE CAST(regexp_extract(duration, '([0-9]+)M', 1) AS BIGINT) END * 60 + CASE WHEN regexp_extract(duration, '([0-9]+)S', 1) = '' THEN 0 ELSE CAST(regexp_extract(duration, '([0-9]+)S', 1) AS BIGINT) END) END), 0) AS BIGINT) AS seconds,
  count(DISTINCT video_id) AS distinct_videos, count(DISTINCT channel_id) AS channels
FROM landing_videos GROUP BY snapshot_date
