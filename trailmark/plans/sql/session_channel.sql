-- Marketing channel of every visitor session.
SELECT session_id, CASE
  WHEN gclid <> '' OR (lower(utm_source) LIKE '%google%' AND regexp_matches(lower(utm_medium), 'cpc|ppc|paid'))
       OR lower(utm_source) LIKE '%adwords%' THEN 'google'
  WHEN fbclid <> '' OR fbc <> '' OR regexp_matches(lower(utm_source), 'facebook|instagram|meta')
       OR lower(utm_source) IN ('ig', 'fb') THEN 'meta'
  WHEN utm_source <> '' OR utm_medium <> '' THEN 'organico'
  END AS channel
FROM __SESSIONS__ s
