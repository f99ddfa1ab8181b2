-- The latest snapshot date staged into the eight narrow columns.
SELECT video_id, title, publishedAt, duration, (CASE WHEN regexp_extract(duration, '([0-9]+)H', 1) = '' THEN 0 ELSE CAST(regexp_extract(duration, '([0-9]+)H', 1) AS BIGINT) END * 3600 + CASE WHEN regexp_extract(duration, '([0-9]+)M', 1) = '' THEN 0 ELSE CAST(regexp_extract(duration, '([0-9]+)M', 1) AS BIGINT) END * 60 + CASE WHEN regexp_extract(duration, '([0-9]+)S', 1) = '' THEN 0 ELSE CAST(regexp_extract(duration, '([0-9]+)S', 1) AS BIGINT) END) AS duration_total_seconds, viewCount, likeCount, commentCount
FROM landing_videos
WHERE starts_with(duration, 'PT') AND snapshot_date = (SELECT max(snapshot_date) FROM landing_videos)
