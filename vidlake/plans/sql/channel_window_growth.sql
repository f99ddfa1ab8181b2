-- Per channel: views of its day rows on its first and last snapshot date.
WITH day AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY video_id, snapshot_date
      ORDER BY loaded_at DESC, title DESC NULLS LAST, publishedAt DESC NULLS LAST,
               duration DESC NULLS LAST, viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
               commentCount DESC NULLS LAST, channel_id DESC NULLS LAST) AS rn
    FROM landing_videos) WHERE rn = 1
),
c AS (SELECT channel_id, snapshot_date, CASE WHEN regexp_full_match(viewCount, '[0-9]+') THEN TRY_CAST(viewCount AS BIGINT) END AS views FROM day),
p AS (SELECT channel_id, snapshot_date, count(*) AS videos, CAST(coalesce(sum(views), 0) AS BIGINT) AS views FROM c GROUP BY 1, 2),
e AS (SELECT channel_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date FROM p GROUP BY 1)
SELECT e.channel_id, e.first_date, e.last_date, f.videos AS videos_first, l.videos AS videos_last,
       f.views AS views_first, l.views AS views_last, l.views - f.views AS growth,
       CASE WHEN f.views <> 0 THEN l.views / CAST(f.views AS DOUBLE) END AS ratio
FROM e JOIN p f ON f.channel_id = e.channel_id AND f.snapshot_date = e.first_date
       JOIN p l ON l.channel_id = e.channel_id AND l.snapshot_date = e.last_date
