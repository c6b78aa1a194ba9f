-- Normalised daily campaign spend rows of every landed Google Ads campaign result.
WITH r AS (
  SELECT sync_run_id, chunk_no, CAST(i - 1 AS INTEGER) AS pos, results[i] AS x
  FROM (SELECT *, generate_subscripts(results, 1) AS i FROM google_ads_results WHERE query_kind = 'campaign'))
SELECT sync_run_id, chunk_no, pos, 'google' AS platform,
  CASE WHEN coalesce(x.segments.date, '') <> '' THEN CAST(x.segments.date AS DATE) END AS date,
  coalesce(x.campaign.id, '') AS campaign_id, coalesce(x.campaign.name, '') AS campaign_name,
  CAST(NULL AS VARCHAR) AS ad_id, CAST(NULL AS VARCHAR) AS ad_name,
  CAST(floor(coalesce(TRY_CAST(nullif(x.metrics.costMicros, '') AS DOUBLE), 0.0) / 1000000.0 * 100.0 + 0.5) AS BIGINT)
    AS spend_cents,
  'BRL' AS currency,
  coalesce(TRY_CAST(regexp_extract(coalesce(x.metrics.impressions, ''), '^\s*([+-]?[0-9]+)', 1) AS BIGINT), 0) AS impressions,
  coalesce(TRY_CAST(regexp_extract(coalesce(x.metrics.clicks, ''), '^\s*([+-]?[0-9]+)', 1) AS BIGINT), 0) AS clicks
FROM r
