-- Normalised daily campaign spend rows of every landed Meta insights record.
WITH r AS (
  SELECT sync_run_id, page_no, CAST(i - 1 AS INTEGER) AS pos, data[i] AS d
  FROM (SELECT *, generate_subscripts(data, 1) AS i FROM meta_insight_pages))
SELECT sync_run_id, page_no, pos, 'meta' AS platform,
  CASE WHEN coalesce(d.date_start, '') <> '' THEN CAST(d.date_start AS DATE) END AS date,
  coalesce(d.campaign_id, '') AS campaign_id, coalesce(d.campaign_name, '') AS campaign_name,
  CAST(NULL AS VARCHAR) AS ad_id, CAST(NULL AS VARCHAR) AS ad_name,
  CAST(floor(coalesce(TRY_CAST(regexp_extract(CASE WHEN coalesce(d.spend, '') = '' THEN '0' ELSE d.spend END,
        '^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0.0) * 100.0 + 0.5) AS BIGINT) AS spend_cents,
  CASE WHEN coalesce(d.account_currency, '') <> '' THEN d.account_currency ELSE 'BRL' END AS currency,
  coalesce(TRY_CAST(regexp_extract(coalesce(d.impressions, ''), '^\s*([+-]?[0-9]+)', 1) AS BIGINT), 0) AS impressions,
  coalesce(TRY_CAST(regexp_extract(coalesce(d.clicks, ''), '^\s*([+-]?[0-9]+)', 1) AS BIGINT), 0) AS clicks
FROM r
