-- The 50 newest kept purchases.
WITH kept AS (
  SELECT * FROM purchase_log p
  WHERE transaction_id IS NULL
     OR id = (SELECT min(q.id) FROM purchase_log q WHERE q.transaction_id = p.transaction_id)),
recent AS (SELECT * FROM kept WHERE created_at >= 1780272000)
SELECT id, created_at, event_time, trk, event_id, raw_email, value, currency, transaction_id, product_id,
       product_name, gclid, gbraid, wbraid, utm_source, utm_medium, utm_campaign, meta_status_code,
       meta_response_ok, ga4_status_code, ga4_response_ok, google_ads_status_code, google_ads_response_ok,
       google_ads_response_body
FROM kept ORDER BY created_at DESC, id DESC LIMIT 50
