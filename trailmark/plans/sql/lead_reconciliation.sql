-- Human Lead events and CRM leads per visitor, and which side lacks them.
WITH web AS (SELECT session_id AS visitor, count(*) AS n, min(timestamp) AS at FROM __EVENTS__ WHERE event_name = 'Lead' AND is_bot = 0 GROUP BY 1),
crm AS (SELECT coalesce(web_ref, '') AS visitor, count(*) AS n, min(first_seen_at) // 1000 AS at FROM crm_leads GROUP BY 1),
known AS (SELECT DISTINCT session_id FROM __SESSIONS__)
SELECT visitor, coalesce(web.n, 0) AS web_leads, coalesce(crm.n, 0) AS crm_leads, web.at AS first_web_lead, crm.at AS first_crm_lead,
       known.session_id IS NOT NULL AS known,
       CASE WHEN visitor = '' THEN 'no id' WHEN crm.n IS NULL THEN 'missing in crm' WHEN web.n IS NULL THEN 'missing on web' ELSE 'matched' END AS status
FROM web FULL JOIN crm USING (visitor) LEFT JOIN known ON known.session_id = visitor
