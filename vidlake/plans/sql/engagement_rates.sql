-- Like and comment rates per video from its latest row.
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
c AS (SELECT video_id, channel_id, snapshot_date, CASE WHEN regexp_full_match(viewCount, '[0-9]+') THEN TRY_CAST(viewCount AS BIGINT) END AS views, CASE WHEN regexp_full_match(likeCount, '[0-9]+') THEN TRY_CAST(likeCount AS BIGINT) END AS likes, CASE WHEN regexp_full_match(commentCount, '[0-9]+') THEN TRY_CAST(commentCount AS BIGINT) END AS comments FROM latest)
SELECT video_id, channel_id, snapshot_date, views, likes, comments,
       CASE WHEN views <> 0 THEN likes / CAST(views AS DOUBLE) END AS like_rate,
       CASE WHEN views <> 0 THEN comments / CAST(views AS DOUBLE) END AS comment_rate
FROM c
