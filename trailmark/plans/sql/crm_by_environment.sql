-- Window CRM leads per environment type.
SELECT environment_type AS k, count(*) AS n
FROM crm_leads
WHERE deleted_at IS NULL AND first_seen_at BETWEEN 1780272000000 AND 1782864000000
  AND environment_type IS NOT NULL
GROUP BY environment_type
ORDER BY n DESC, k
