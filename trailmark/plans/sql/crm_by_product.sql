-- Window CRM leads and won value per product of interest.
SELECT product_interest AS k, count(*) AS n,
       coalesce(sum(CASE WHEN stage = 'ganho' THEN sale_value END), 0) AS won
FROM crm_leads
WHERE deleted_at IS NULL AND first_seen_at BETWEEN 1780272000000 AND 1782864000000
  AND product_interest IS NOT NULL
GROUP BY product_interest
ORDER BY n DESC, k
