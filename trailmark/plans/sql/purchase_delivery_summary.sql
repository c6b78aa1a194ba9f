-- Purchase delivery over the 24 hours before 2026-07-01.
WITH kept AS (
  SELECT * FROM purchase_log p
  WHERE transaction_id IS NULL
     OR id = (SELECT min(q.id) FROM purchase_log q WHERE q.transaction_id = p.transaction_id)),
recent AS (SELECT * FROM kept WHERE created_at >= 1780272000)
, day AS (SELECT * FROM kept WHERE created_at > 1782777600)
SELECT count(*) AS total,
       sum(CASE WHEN meta_response_ok = 1 THEN 1 ELSE 0 END) AS meta_ok,
       sum(CASE WHEN ga4_response_ok = 1 THEN 1 ELSE 0 END) AS ga4_ok,
       sum(CASE WHEN google_ads_response_ok = 1 THEN 1 ELSE 0 END) AS gads_ok,
       sum(CASE WHEN lower(google_ads_response_body) LIKE 'skipped:%' THEN 1 ELSE 0 END) AS gads_skipped
FROM day
