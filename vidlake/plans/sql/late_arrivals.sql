-- Per channel and date: rows, late rows (over 24 h after 00:00 UTC), delays and loads.
WITH l AS (SELECT channel_id, snapshot_date, loaded_at,
  (epoch_us(loaded_at) - CAST(datediff('day', DATE '1970-01-01', snapshot_date) AS BIGINT) * 86400000000) AS delay
  FROM landing_videos)
SELECT channel_id, snapshot_date, count(*) AS rows, count(*) FILTER (WHERE delay > 86400000000) AS late_rows,
       max(delay) / 3600000000.0 AS max_delay_hours, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT loaded_at) AS loads
FROM l GROUP BY 1, 2
