-- A verdict per archive row: JSON object or not, required keys present (JSON null counts), item count.
WITH rows AS (
  SELECT 'channel_responses' AS source, response_id, status, body FROM channel_responses
  UNION ALL SELECT 'playlist_pages', response_id, status, body FROM playlist_pages
  UNION ALL SELECT 'video_batches', response_id, status, body FROM video_batches),
j AS (
  SELECT *, coalesce((CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT', false) AS json_ok FROM rows),
k AS (
  SELECT *,
    CASE WHEN json_ok THEN CASE WHEN json_type(CASE WHEN json_ok THEN body END, '$.items') = 'ARRAY' THEN json_extract(CASE WHEN json_ok THEN body END, '$.items[*]') END END AS items
  FROM j)
SELECT source, response_id, status, json_ok,
  CASE WHEN status = 200 AND json_ok THEN
    CASE source
      WHEN 'channel_responses' THEN coalesce(len(items), 0) > 0
           AND json_extract(items[1], '$.contentDetails.relatedPlaylists.uploads') IS NOT NULL
      WHEN 'playlist_pages' THEN coalesce(list_bool_and(list_transform(items,
           lambda x: json_extract(x, '$.contentDetails.videoId') IS NOT NULL)), true)
      ELSE coalesce(list_bool_and(list_transform(items, lambda x:
           json_extract(x, '$.id') IS NOT NULL AND json_extract(x, '$.snippet.title') IS NOT NULL
           AND json_extract(x, '$.snippet.publishedAt') IS NOT NULL
           AND json_extract(x, '$.contentDetails.duration') IS NOT NULL
           AND json_extract(x, '$.statistics') IS NOT NULL)), true)
    END END AS fields_ok,
  CASE WHEN json_ok THEN CAST(coalesce(len(items), 0) AS INTEGER) END AS n_items
FROM k
