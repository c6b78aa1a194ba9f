-- Daily keyword stats rows of every landed Google Ads keyword result (removed and empty keywords dropped).
WITH r AS (
  SELECT sync_run_id, chunk_no, CAST(i - 1 AS INTEGER) AS pos, results[i] AS x
  FROM (SELECT *, generate_subscripts(results, 1) AS i FROM google_ads_results WHERE query_kind = 'keyword'))
SELECT sync_run_id, chunk_no, pos,
  CASE WHEN coalesce(x.segments.date, '') <> '' THEN CAST(x.segments.date AS DATE) END AS date,
  coalesce(x.campaign.id, '') AS campaign_id, coalesce(x.campaign.name, '') AS campaign_name,
  coalesce(x.adGroup.id, '') AS ad_group_id, x.adGroupCriterion.keyword.text AS keyword,
  coalesce(x.adGroupCriterion.keyword.matchType, '') AS match_type,
  coalesce(TRY_CAST(regexp_extract(coalesce(x.metrics.clicks, ''), '^\s*([+-]?[0-9]+)', 1) AS BIGINT), 0) AS clicks,
  coalesce(TRY_CAST(regexp_extract(coalesce(x.metrics.impressions, ''), '^\s*([+-]?[0-9]+)', 1) AS BIGINT), 0) AS impressions,
  CAST(floor(coalesce(TRY_CAST(nullif(x.metrics.costMicros, '') AS DOUBLE), 0.0) / 1000000.0 * 100.0 + 0.5) AS BIGINT)
    AS cost_cents,
  coalesce(x.metrics.conversions, 0.0) AS conversions
FROM r
WHERE coalesce(x.adGroupCriterion.status, '') <> 'REMOVED' AND coalesce(x.adGroupCriterion.keyword.text, '') <> ''
