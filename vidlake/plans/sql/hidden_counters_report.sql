-- Per channel, latest row per video: hidden (null) and unreadable counters.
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
)
SELECT channel_id, count(*) AS videos,
  count(*) FILTER (WHERE viewCount IS NULL) AS hidden_views,
  count(*) FILTER (WHERE likeCount IS NULL) AS hidden_likes,
  count(*) FILTER (WHERE commentCount IS NULL) AS hidden_comments,
  count(*) FILTER (WHERE (viewCount IS NOT NULL AND NOT regexp_full_match(viewCount, '[0-9]+'))
                      OR (likeCount IS NOT NULL AND NOT regexp_full_match(likeCount, '[0-9]+'))
                      OR (commentCount IS NOT NULL AND NOT regexp_full_match(commentCount, '[0-9]+'))) AS unreadable
FROM latest GROUP BY channel_id
