-- Each requested handle: channel id and uploads playlist of items[0] of its latest 200 response, or the error.
WITH reqs AS (SELECT DISTINCT request_handle FROM channel_responses),
ok AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_handle ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM channel_responses WHERE status = 200) WHERE rn = 1),
d AS (
  SELECT request_handle,
    CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' THEN body END AS j
  FROM ok),
f AS (
  SELECT r.request_handle, d.request_handle IS NOT NULL AS answered, d.j,
    json_extract_string(d.j, '$.items[0].id') AS cid,
    json_extract_string(d.j, '$.items[0].contentDetails.relatedPlaylists.uploads') AS pid,
    CASE WHEN json_type(d.j, '$.items') = 'ARRAY' THEN json_array_length(d.j, '$.items') ELSE 0 END AS n
  FROM reqs r LEFT JOIN d USING (request_handle)),
e AS (
  SELECT request_handle, cid, pid,
    CASE WHEN NOT answered THEN 'no_response' WHEN j IS NULL THEN 'malformed' WHEN n = 0 THEN 'no_items'
         WHEN cid IS NULL OR pid IS NULL THEN 'missing_field' END AS error
  FROM f)
SELECT request_handle, CASE WHEN error IS NULL THEN cid END AS channel_id,
       CASE WHEN error IS NULL THEN pid END AS playlist_id, error
FROM e
