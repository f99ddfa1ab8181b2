-- Per channel and date, one day row per video: counter sums and null counts.
WITH day AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY video_id, snapshot_date
      ORDER BY loaded_at DESC, title DESC NULLS LAST, publishedAt DESC NULLS LAST,
               duration DESC NULLS LAST, viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
               commentCount DESC NULLS LAST, channel_id DESC NULLS LAST) AS rn
    FROM landing_videos) WHERE rn = 1
),
c AS (SELECT channel_id, snapshot_date, CASE WHEN regexp_full_match(viewCount, '[0-9]+') THEN TRY_CAST(viewCount AS BIGINT) END AS views, CASE WHEN regexp_full_match(likeCount, '[0-9]+') THEN TRY_CAST(likeCount AS BIGINT) END AS likes, CASE WHEN regexp_full_match(commentCount, '[0-9]+') THEN TRY_CAST(commentCount AS BIGINT) END AS comments FROM day)
SELECT channel_id, snapshot_date, count(*) AS videos,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
       CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum(comments), 0) AS BIGINT) AS comments,
       count(*) FILTER (WHERE views IS NULL) AS null_views,
       count(*) FILTER (WHERE likes IS NULL) AS null_likes,
       count(*) FILTER (WHERE comments IS NULL) AS null_comments
FROM c GROUP BY channel_id, snapshot_date
