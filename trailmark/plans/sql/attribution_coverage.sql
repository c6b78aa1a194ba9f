-- Leads that got a channel from their session, and distinct non-empty web refs seen.
SELECT count(*) FILTER (WHERE resolved) AS attribution_resolved,
       count(DISTINCT CASE WHEN coalesce(web_ref, '') <> '' THEN web_ref END) AS web_refs_seen
FROM (__LEAD_ATTRIBUTION__) a
