-- One attribution row per visitor: first-hit context, last non-empty campaign values.
WITH __HITS__
, th AS (SELECT * FROM enriched WHERE disposition = 'tracked')
SELECT session_id,
  arg_min(external_id, (ts_ms, hit_id)) AS external_id,
  coalesce(arg_max(fbclid, (ts_ms, hit_id)) FILTER (WHERE fbclid <> ''), '') AS fbclid,
  coalesce(arg_max(gclid, (ts_ms, hit_id)) FILTER (WHERE gclid <> ''), '') AS gclid,
  coalesce(arg_max(msclkid, (ts_ms, hit_id)) FILTER (WHERE msclkid <> ''), '') AS msclkid,
  coalesce(arg_max(fbc, (ts_ms, hit_id)) FILTER (WHERE fbc <> ''), '') AS fbc,
  arg_min(fbp, (ts_ms, hit_id)) AS fbp,
  arg_min(coalesce(ip, ''), (ts_ms, hit_id)) AS ip_address,
  arg_min(coalesce(user_agent, ''), (ts_ms, hit_id)) AS user_agent,
  arg_min(coalesce(referrer, ''), (ts_ms, hit_id)) AS referrer,
  arg_min(url, (ts_ms, hit_id)) AS landing_url,
  CAST(floor(min(ts_ms) / 1000) AS BIGINT) AS created_at,
  CAST(floor(max(ts_ms) / 1000) AS BIGINT) AS updated_at,
  coalesce(arg_max(utm_source, (ts_ms, hit_id)) FILTER (WHERE utm_source <> ''), '') AS utm_source,
  coalesce(arg_max(utm_medium, (ts_ms, hit_id)) FILTER (WHERE utm_medium <> ''), '') AS utm_medium,
  coalesce(arg_max(utm_campaign, (ts_ms, hit_id)) FILTER (WHERE utm_campaign <> ''), '') AS utm_campaign,
  coalesce(arg_max(utm_content, (ts_ms, hit_id)) FILTER (WHERE utm_content <> ''), '') AS utm_content,
  coalesce(arg_max(utm_term, (ts_ms, hit_id)) FILTER (WHERE utm_term <> ''), '') AS utm_term
FROM th GROUP BY session_id
