-- Window CRM leads per UTC day of first contact.
SELECT DATE '1970-01-01' + CAST(floor(first_seen_at / 86400000) AS INTEGER) AS date, count(*) AS n
FROM crm_leads
WHERE deleted_at IS NULL AND first_seen_at BETWEEN 1780272000000 AND 1782864000000
GROUP BY 1
ORDER BY 1
