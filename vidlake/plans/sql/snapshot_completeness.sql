-- Every date and every channel whose first date is on or before it: presence, rows, videos.
WITH dates AS (SELECT DISTINCT snapshot_date FROM landing_videos),
firsts AS (SELECT channel_id, min(snapshot_date) AS first_date FROM landing_videos GROUP BY 1),
p AS (SELECT channel_id, snapshot_date, count(*) AS rows, count(DISTINCT video_id) AS videos FROM landing_videos GROUP BY 1, 2)
SELECT d.snapshot_date, f.channel_id, p.rows IS NOT NULL AS present, coalesce(p.rows, 0) AS rows, coalesce(p.videos, 0) AS videos
FROM dates d JOIN firsts f ON f.first_date <= d.snapshot_date
LEFT JOIN p ON p.channel_id = f.channel_id AND p.snapshot_date = d.snapshot_date
