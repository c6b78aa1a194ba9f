-- The 15 cities (with their state) with most window CRM leads.
SELECT city AS k, uf, count(*) AS n
FROM crm_leads
WHERE deleted_at IS NULL AND first_seen_at BETWEEN 1780272000000 AND 1782864000000
  AND city IS NOT NULL AND city <> ''
GROUP BY city, uf
ORDER BY n DESC, k, uf NULLS FIRST
LIMIT 15
