-- Window CRM leads per non-empty state code.
SELECT uf AS k, count(*) AS n
FROM crm_leads
WHERE deleted_at IS NULL AND first_seen_at BETWEEN 1780272000000 AND 1782864000000
  AND uf IS NOT NULL AND uf <> ''
GROUP BY uf
