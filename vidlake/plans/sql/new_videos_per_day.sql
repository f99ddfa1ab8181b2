-- Per channel and date: distinct videos, and those whose first date anywhere is this date.
WITH f AS (SELECT video_id, min(snapshot_date) AS first_date FROM landing_videos GROUP BY 1),
s AS (SELECT DISTINCT channel_id, snapshot_date, video_id FROM landing_videos)
SELECT channel_id, snapshot_date, count(*) AS total_videos,
       count(*) FILTER (WHERE s.snapshot_date = f.first_date) AS new_videos
FROM s JOIN f USING (video_id) GROUP BY channel_id, snapshot_date
