-- Versions of (title, duration) per video over its day rows, with validity dates.
WITH day AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY video_id, snapshot_date
      ORDER BY loaded_at DESC, title DESC NULLS LAST, publishedAt DESC NULLS LAST,
               duration DESC NULLS LAST, viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
               commentCount DESC NULLS LAST, channel_id DESC NULLS LAST) AS rn
    FROM landing_videos) WHERE rn = 1
),
c AS (SELECT video_id, snapshot_date, title, duration,
        CASE WHEN lag(snapshot_date) OVER w IS NULL OR title IS DISTINCT FROM lag(title) OVER w
                  OR duration IS DISTINCT FROM lag(duration) OVER w THEN 1 ELSE 0 END AS start
      FROM day WINDOW w AS (PARTITION BY video_id ORDER BY snapshot_date)),
v AS (SELECT *, sum(start) OVER (PARTITION BY video_id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS ver FROM c),
g AS (SELECT video_id, ver, min(snapshot_date) AS valid_from, arg_min(title, snapshot_date) AS title,
             arg_min(duration, snapshot_date) AS duration, CAST(count(*) AS INTEGER) AS days_seen FROM v GROUP BY 1, 2)
SELECT video_id, valid_from, title, duration, lead(valid_from) OVER (PARTITION BY video_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY video_id ORDER BY valid_from) IS NULL AS is_current, days_seen
FROM g
