-- Sessions per channel, those with a human Lead event, and these events.
WITH leads AS (SELECT session_id, count(*) AS n FROM __EVENTS__ WHERE event_name = 'Lead' AND is_bot = 0 GROUP BY 1)
SELECT coalesce(channel, '(none)') AS channel, count(*) AS sessions, count(n) AS converted,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS leads, count(n) / count(*) AS conversion_rate
FROM (__SESSION_CHANNEL__) c LEFT JOIN leads USING (session_id) GROUP BY 1
