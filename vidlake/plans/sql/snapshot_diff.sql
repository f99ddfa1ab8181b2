-- Videos added, removed or changed in title or duration between the two latest dates.
WITH day AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY video_id, snapshot_date
      ORDER BY loaded_at DESC, title DESC NULLS LAST, publishedAt DESC NULLS LAST,
               duration DESC NULLS LAST, viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
               commentCount DESC NULLS LAST, channel_id DESC NULLS LAST) AS rn
    FROM landing_videos) WHERE rn = 1
),
d2 AS (SELECT max(snapshot_date) AS d FROM landing_videos),
d1 AS (SELECT max(snapshot_date) AS d FROM landing_videos WHERE snapshot_date < (SELECT d FROM d2)),
o AS (SELECT * FROM day WHERE snapshot_date = (SELECT d FROM d1)),
n AS (SELECT * FROM day WHERE snapshot_date = (SELECT d FROM d2)),
j AS (SELECT coalesce(n.video_id, o.video_id) AS video_id,
        CASE WHEN o.video_id IS NULL THEN 'added' WHEN n.video_id IS NULL THEN 'removed'
             WHEN o.title IS DISTINCT FROM n.title OR o.duration IS DISTINCT FROM n.duration THEN 'changed' END AS status,
        coalesce(n.channel_id, o.channel_id) AS channel_id, o.title AS old_title, n.title AS new_title,
        o.duration AS old_duration, n.duration AS new_duration
      FROM o FULL OUTER JOIN n ON o.video_id = n.video_id)
SELECT * FROM j WHERE status IS NOT NULL
