-- Total, currently qualified and currently won window CRM leads.
SELECT count(*) AS total,
       count(*) FILTER (WHERE stage = 'qualificado') AS qualified,
       count(*) FILTER (WHERE stage = 'ganho') AS sales
FROM crm_leads
WHERE deleted_at IS NULL AND first_seen_at BETWEEN 1780272000000 AND 1782864000000
