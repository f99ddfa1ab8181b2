-- Per source, UTC hour and status: stored responses, distinct requests and bodies that are not a JSON object.
WITH rows AS (
  SELECT 'channels' AS source, fetched_at, status, request_handle AS k1, NULL AS k2, body FROM channel_responses
  UNION ALL
  SELECT 'pages', fetched_at, status, playlist_id, page_token, body FROM playlist_pages
  UNION ALL
  SELECT 'videos', fetched_at, status, request_ids, NULL, body FROM video_batches)
SELECT source, make_timestamp(epoch_us(fetched_at) // 3600000000 * 3600000000) AS hour, status,
  count(*) AS responses,
  count(DISTINCT struct_pack(k1 := k1, k2 := k2)) AS requests,
  count(*) FILTER (WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) END, '') <> 'OBJECT') AS malformed
FROM rows GROUP BY 1, 2, 3
