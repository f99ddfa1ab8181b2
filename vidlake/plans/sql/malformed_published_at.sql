-- Rows whose publishedAt is null or not a strict UTC timestamp text naming a real instant.
SELECT video_id, channel_id, snapshot_date, loaded_at, publishedAt,
  CASE WHEN publishedAt IS NULL THEN 'null' ELSE 'invalid' END AS reason
FROM landing_videos
WHERE publishedAt IS NULL
   OR NOT regexp_full_match(publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
   OR TRY_CAST(replace(substr(publishedAt, 1, 19), 'T', ' ') AS TIMESTAMP) IS NULL
