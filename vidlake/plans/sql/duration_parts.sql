-- Each distinct time-only duration text: its parts, total seconds and row count.
SELECT duration, CASE WHEN regexp_extract(duration, '([0-9]+)H', 1) = '' THEN 0 ELSE CAST(regexp_extract(duration, '([0-9]+)H', 1) AS BIGINT) END AS hours, CASE WHEN regexp_extract(duration, '([0-9]+)M', 1) = '' THEN 0 ELSE CAST(regexp_extract(duration, '([0-9]+)M', 1) AS BIGINT) END AS minutes, CASE WHEN regexp_extract(duration, '([0-9]+)S', 1) = '' THEN 0 ELSE CAST(regexp_extract(duration, '([0-9]+)S', 1) AS BIGINT) END AS seconds, (CASE WHEN regexp_extract(duration, '([0-9]+)H', 1) = '' THEN 0 ELSE CAST(regexp_extract(duration, '([0-9]+)H', 1) AS BIGINT) END * 3600 + CASE WHEN regexp_extract(duration, '([0-9]+)M', 1) = '' THEN 0 ELSE CAST(regexp_extract(duration, '([0-9]+)M', 1) AS BIGINT) END * 60 + CASE WHEN regexp_extract(duration, '([0-9]+)S', 1) = '' THEN 0 ELSE CAST(regexp_extract(duration, '([0-9]+)S', 1) AS BIGINT) END) AS total_seconds, count(*) AS rows
FROM landing_videos WHERE starts_with(duration, 'PT') GROUP BY duration
