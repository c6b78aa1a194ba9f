-- Window CRM leads with their effective origin after web-session attribution.
WITH ch AS (__SESSION_CHANNEL__),
l AS (SELECT * FROM crm_leads WHERE deleted_at IS NULL AND first_seen_at BETWEEN 1780272000000 AND 1782864000000)
SELECT l.lead_id,
  CASE WHEN coalesce(l.origin, '') = '' THEN 'desconhecido' ELSE l.origin END AS stored_origin,
  l.web_ref,
  coalesce(c.channel, CASE WHEN coalesce(l.origin, '') = '' THEN 'desconhecido' ELSE l.origin END) AS effective_origin,
  c.channel IS NOT NULL AS resolved, l.stage, l.sale_value
FROM l LEFT JOIN ch c ON coalesce(l.web_ref, '') <> '' AND c.session_id = l.web_ref AND c.channel IS NOT NULL
