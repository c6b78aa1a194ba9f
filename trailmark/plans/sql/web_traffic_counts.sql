-- Human Lead events and newly created visitor sessions of the window.
SELECT
  (SELECT count(*) FROM __EVENTS__ WHERE event_name = 'Lead' AND is_bot = 0 AND timestamp BETWEEN 1780272000 AND 1782864000) AS web_leads,
  (SELECT count(*) FROM __SESSIONS__ WHERE created_at BETWEEN 1780272000 AND 1782864000) AS lp_views
