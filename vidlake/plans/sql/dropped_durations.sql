-- Duration values that do not start with 'PT', classified, with rows and distinct videos.
SELECT duration,
  CASE WHEN duration IS NULL THEN 'null' WHEN duration = '' THEN 'empty'
       WHEN regexp_matches(duration, '^P[0-9]+D') THEN 'days' ELSE 'other' END AS kind,
  count(*) AS rows, count(DISTINCT video_id) AS videos
FROM landing_videos WHERE duration IS NULL OR NOT starts_with(duration, 'PT') GROUP BY duration
