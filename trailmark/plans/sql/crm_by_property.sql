-- Window CRM leads per property type.
SELECT property_type AS k, count(*) AS n
FROM crm_leads
WHERE deleted_at IS NULL AND first_seen_at BETWEEN 1780272000000 AND 1782864000000
  AND property_type IS NOT NULL
GROUP BY property_type
ORDER BY n DESC, k
