-- Landing rows breaking any format rule, with the broken rule names in rule order.
WITH c AS (
  SELECT video_id, channel_id, snapshot_date, loaded_at,
    list_filter([
      CASE WHEN NOT coalesce(regexp_full_match(video_id, '[A-Za-z0-9_-]{11}'), false) THEN 'video_id' END,
      CASE WHEN NOT coalesce(regexp_full_match(channel_id, 'UC[A-Za-z0-9_-]{22}'), false) THEN 'channel_id' END,
      CASE WHEN (viewCount IS NOT NULL AND NOT regexp_full_match(viewCount, '[0-9]+'))
             OR (likeCount IS NOT NULL AND NOT regexp_full_match(likeCount, '[0-9]+'))
             OR (commentCount IS NOT NULL AND NOT regexp_full_match(commentCount, '[0-9]+')) THEN 'counters' END,
      CASE WHEN publishedAt IS NULL
             OR NOT regexp_full_match(publishedAt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')
             OR TRY_CAST(replace(substr(publishedAt, 1, 19), 'T', ' ') AS TIMESTAMP) IS NULL THEN 'published_at' END,
      CASE WHEN duration IS NULL THEN 'duration' END,
      CASE WHEN epoch_us(loaded_at) < CAST(datediff('day', DATE '1970-01-01', snapshot_date) AS BIGINT) * 86400000000
           THEN 'loaded_at' END
    ], lambda x: x IS NOT NULL) AS failed
  FROM landing_videos)
SELECT * FROM c WHERE len(failed) > 0
