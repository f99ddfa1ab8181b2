-- Day rows where a counter is below its value on the video's previous date.
WITH day AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY video_id, snapshot_date
      ORDER BY loaded_at DESC, title DESC NULLS LAST, publishedAt DESC NULLS LAST,
               duration DESC NULLS LAST, viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
               commentCount DESC NULLS LAST, channel_id DESC NULLS LAST) AS rn
    FROM landing_videos) WHERE rn = 1
),
c AS (SELECT video_id, snapshot_date, channel_id, CASE WHEN regexp_full_match(viewCount, '[0-9]+') THEN TRY_CAST(viewCount AS BIGINT) END AS views, CASE WHEN regexp_full_match(likeCount, '[0-9]+') THEN TRY_CAST(likeCount AS BIGINT) END AS likes, CASE WHEN regexp_full_match(commentCount, '[0-9]+') THEN TRY_CAST(commentCount AS BIGINT) END AS comments FROM day),
l AS (SELECT *, lag(snapshot_date) OVER w AS prev_date, lag(views) OVER w AS pv, lag(likes) OVER w AS pl,
             lag(comments) OVER w AS pc FROM c WINDOW w AS (PARTITION BY video_id ORDER BY snapshot_date)),
u AS (SELECT video_id, snapshot_date, 'views' AS counter, channel_id, prev_date, pv AS prev_value, views AS value FROM l
      UNION ALL SELECT video_id, snapshot_date, 'likes', channel_id, prev_date, pl, likes FROM l
      UNION ALL SELECT video_id, snapshot_date, 'comments', channel_id, prev_date, pc, comments FROM l)
SELECT video_id, snapshot_date, counter, channel_id, prev_date, prev_value, value, prev_value - value AS "drop"
FROM u WHERE value < prev_value
