-- Each channel's ten most viewed videos by latest row, ties sharing a rank.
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
v AS (SELECT channel_id, video_id, CASE WHEN regexp_full_match(viewCount, '[0-9]+') THEN TRY_CAST(viewCount AS BIGINT) END AS views, title, snapshot_date FROM latest),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY channel_id ORDER BY views DESC) AS INTEGER) AS rank FROM v WHERE views IS NOT NULL)
SELECT channel_id, video_id, rank, views, title, snapshot_date FROM r WHERE rank <= 10
