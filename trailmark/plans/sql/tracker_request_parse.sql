-- Acceptance, reject reason, event identity and client address of every conversion request.
WITH j AS (
  SELECT request_id, connecting_ip, forwarded_for,
         CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object, body
  FROM tracker_requests),
f AS (
  SELECT *,
    CASE WHEN is_object THEN json_extract(body, '$.event_name') END AS jn,
    CASE WHEN is_object THEN json_extract(body, '$.event_id') END AS ji,
    CASE WHEN is_object THEN json_extract_string(body, '$.event_time') END AS jt
  FROM j),
g AS (
  SELECT *,
    CASE WHEN jt IS NOT NULL AND regexp_full_match(jt, '-?[0-9]+') THEN TRY_CAST(jt AS BIGINT) END AS t,
    jn IS NULL OR json_type(jn) = 'NULL' OR ji IS NULL OR json_type(ji) = 'NULL' AS missing_id
  FROM f)
SELECT request_id,
  is_object AND NOT missing_id AND t IS NOT NULL AS accepted,
  CASE WHEN NOT is_object THEN 'bad_json' WHEN missing_id OR t IS NULL THEN 'missing_field' ELSE '' END AS reject_reason,
  CASE WHEN is_object AND json_type(jn) <> 'NULL' THEN json_extract_string(body, '$.event_name') END AS event_name,
  CASE WHEN is_object AND json_type(ji) <> 'NULL' THEN json_extract_string(body, '$.event_id') END AS event_id,
  t AS event_time,
  CASE WHEN coalesce(connecting_ip, '') <> '' THEN connecting_ip
       ELSE coalesce(trim(split_part(forwarded_for, ',', 1)), '') END AS client_ip
FROM g
