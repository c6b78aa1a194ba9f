-- Quoted value pending and value won among window CRM leads.
SELECT coalesce(sum(CASE WHEN stage = 'orcado' THEN quote_value END), 0) AS pending_revenue,
       coalesce(sum(CASE WHEN stage = 'ganho' THEN sale_value END), 0) AS won_revenue
FROM crm_leads
WHERE deleted_at IS NULL AND first_seen_at BETWEEN 1780272000000 AND 1782864000000
