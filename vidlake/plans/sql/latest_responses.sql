-- Per archived request: attempts of any status and the latest status-200 response answering it.
WITH rows AS (
  SELECT 'channels' AS source, request_handle AS request_key, response_id, fetched_at, status FROM channel_responses
  UNION ALL
  SELECT 'pages', playlist_id || ' ' || coalesce(page_token, ''), response_id, fetched_at, status FROM playlist_pages
  UNION ALL
  SELECT 'videos', request_ids, response_id, fetched_at, status FROM video_batches),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, request_key
                               ORDER BY (status = 200) DESC, fetched_at DESC, response_id DESC) AS rn,
         count(*) OVER (PARTITION BY source, request_key) AS attempts
  FROM rows)
SELECT source, request_key, attempts,
  CASE WHEN status = 200 THEN response_id END AS response_id,
  CASE WHEN status = 200 THEN fetched_at END AS fetched_at,
  status = 200 AS ok
FROM ranked WHERE rn = 1
