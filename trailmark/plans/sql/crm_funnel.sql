-- Window CRM leads per current stage (NULL stage is its own row).
SELECT stage, count(*) AS n
FROM crm_leads
WHERE deleted_at IS NULL AND first_seen_at BETWEEN 1780272000000 AND 1782864000000
GROUP BY stage
