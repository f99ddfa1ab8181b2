-- Per video and date: counters and change since the previous day row.
WITH day AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY video_id, snapshot_date
      ORDER BY loaded_at DESC, title DESC NULLS LAST, publishedAt DESC NULLS LAST,
               duration DESC NULLS LAST, viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
               commentCount DESC NULLS LAST, channel_id DESC NULLS LAST) AS rn
    FROM landing_videos) WHERE rn = 1
),
c AS (SELECT video_id, snapshot_date, channel_id, CASE WHEN regexp_full_match(viewCount, '[0-9]+') THEN TRY_CAST(viewCount AS BIGINT) END AS views, CASE WHEN regexp_full_match(likeCount, '[0-9]+') THEN TRY_CAST(likeCount AS BIGINT) END AS likes, CASE WHEN regexp_full_match(commentCount, '[0-9]+') THEN TRY_CAST(commentCount AS BIGINT) END AS comments FROM day)
SELECT video_id, snapshot_date, channel_id,
  lag(snapshot_date) OVER w AS prev_date,
  CAST(datediff('day', lag(snapshot_date) OVER w, snapshot_date) AS INTEGER) AS days_between,
  views, likes, comments,
  views - lag(views) OVER w AS view_delta, likes - lag(likes) OVER w AS like_delta,
  comments - lag(comments) OVER w AS comment_delta
FROM c WINDOW w AS (PARTITION BY video_id ORDER BY snapshot_date)
