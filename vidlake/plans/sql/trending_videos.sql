-- Videos with the greatest view gain from the earliest date of the prior week to the latest date.
WITH day AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY video_id, snapshot_date
      ORDER BY loaded_at DESC, title DESC NULLS LAST, publishedAt DESC NULLS LAST,
               duration DESC NULLS LAST, viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
               commentCount DESC NULLS LAST, channel_id DESC NULLS LAST) AS rn
    FROM landing_videos) WHERE rn = 1
),
m AS (SELECT max(snapshot_date) AS d FROM landing_videos),
c AS (SELECT video_id, snapshot_date, channel_id, CASE WHEN regexp_full_match(viewCount, '[0-9]+') THEN TRY_CAST(viewCount AS BIGINT) END AS views FROM day),
now AS (SELECT c.* FROM c, m WHERE snapshot_date = m.d),
base AS (SELECT * EXCLUDE (rn) FROM (SELECT c.*, row_number() OVER (PARTITION BY video_id ORDER BY snapshot_date) rn
         FROM c, m WHERE snapshot_date >= m.d - 7 AND snapshot_date < m.d) WHERE rn = 1),
g AS (SELECT now.video_id, now.channel_id, base.snapshot_date AS base_date, base.views AS base_views, now.views AS views,
             now.views - base.views AS gain, (now.views - base.views) / CAST(datediff('day', base.snapshot_date, now.snapshot_date) AS DOUBLE) AS per_day
      FROM now JOIN base USING (video_id) WHERE now.views IS NOT NULL AND base.views IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (ORDER BY gain DESC) AS INTEGER) AS rank FROM g)
SELECT video_id, channel_id, rank, base_date, base_views, views, gain, per_day FROM r WHERE rank <= 50
