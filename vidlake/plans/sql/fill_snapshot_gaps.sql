-- Per video and table date: counters, on the line between known values where missing.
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
span AS (SELECT video_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date FROM c GROUP BY ALL),
grid AS (
  SELECT s.video_id, d.snapshot_date, c.channel_id, c.snapshot_date IS NOT NULL AS observed, views, likes, comments
  FROM span s JOIN (SELECT DISTINCT snapshot_date FROM landing_videos) d ON d.snapshot_date BETWEEN first_date AND last_date
  LEFT JOIN c ON c.video_id = s.video_id AND c.snapshot_date = d.snapshot_date
),
numbers AS (
  UNPIVOT (SELECT video_id, snapshot_date, views, likes, comments FROM grid) ON views, likes, comments INTO NAME counter VALUE value
),
series AS (
  SELECT g.video_id, g.snapshot_date, k.counter,
    (SELECT max(n.snapshot_date) FROM numbers n WHERE n.video_id = g.video_id AND n.counter = k.counter AND n.snapshot_date <= g.snapshot_date) AS d0,
    (SELECT min(n.snapshot_date) FROM numbers n WHERE n.video_id = g.video_id AND n.counter = k.counter AND n.snapshot_date >= g.snapshot_date) AS d1
  FROM grid g CROSS JOIN (VALUES ('views'), ('likes'), ('comments')) k(counter)
),
filled AS (
  SELECT s.video_id, s.snapshot_date, s.counter,
    CASE WHEN d0 = d1 THEN a.value::DOUBLE
         ELSE a.value + (b.value - a.value)::DOUBLE / (d1 - d0) * (s.snapshot_date - d0) END AS value
  FROM series s
  JOIN numbers a ON a.video_id = s.video_id AND a.counter = s.counter AND a.snapshot_date = d0
  JOIN numbers b ON b.video_id = s.video_id AND b.counter = s.counter AND b.snapshot_date = d1
)
SELECT g.video_id, g.snapshot_date,
  (SELECT arg_max(c.channel_id, c.snapshot_date) FROM c WHERE c.video_id = g.video_id AND c.snapshot_date <= g.snapshot_date) AS channel_id,
  g.observed,
  max(f.value) FILTER (counter = 'views') AS views,
  max(f.value) FILTER (counter = 'likes') AS likes,
  max(f.value) FILTER (counter = 'comments') AS comments
FROM grid g LEFT JOIN filled f ON f.video_id = g.video_id AND f.snapshot_date = g.snapshot_date
GROUP BY g.video_id, g.snapshot_date, g.observed
