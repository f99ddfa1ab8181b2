-- Channels ranked by views of their day rows on the latest date, top 100 with ties.
WITH day AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY video_id, snapshot_date
      ORDER BY loaded_at DESC, title DESC NULLS LAST, publishedAt DESC NULLS LAST,
               duration DESC NULLS LAST, viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
               commentCount DESC NULLS LAST, channel_id DESC NULLS LAST) AS rn
    FROM landing_videos) WHERE rn = 1
),
c AS (SELECT channel_id, CASE WHEN regexp_full_match(viewCount, '[0-9]+') THEN TRY_CAST(viewCount AS BIGINT) END AS views, CASE WHEN regexp_full_match(likeCount, '[0-9]+') THEN TRY_CAST(likeCount AS BIGINT) END AS likes, CASE WHEN regexp_full_match(commentCount, '[0-9]+') THEN TRY_CAST(commentCount AS BIGINT) END AS comments FROM day WHERE snapshot_date = (SELECT max(snapshot_date) FROM landing_videos)),
t AS (SELECT channel_id, CAST(coalesce(sum(views),0) AS BIGINT) AS views, CAST(coalesce(sum(likes),0) AS BIGINT) AS likes,
             CAST(coalesce(sum(comments),0) AS BIGINT) AS comments, count(*) AS videos FROM c GROUP BY channel_id),
r AS (SELECT *, CAST(rank() OVER (ORDER BY views DESC) AS INTEGER) AS rank FROM t)
SELECT channel_id, rank, views, likes, comments, videos FROM r WHERE rank <= 100
