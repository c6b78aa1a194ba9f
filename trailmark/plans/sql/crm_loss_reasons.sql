-- Lost window CRM leads per loss reason.
SELECT loss_reason AS k, count(*) AS n
FROM crm_leads
WHERE deleted_at IS NULL AND first_seen_at BETWEEN 1780272000000 AND 1782864000000
  AND stage = 'perdido' AND loss_reason IS NOT NULL
GROUP BY loss_reason
ORDER BY n DESC, k
