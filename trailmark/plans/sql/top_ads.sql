-- The ten ads with the highest spend in the report window.
WITH s AS (SELECT * FROM ad_spend WHERE date BETWEEN DATE '2026-06-01' AND DATE '2026-07-01')
SELECT ad_name AS name, sum(spend_cents) / 100.0 AS invest, sum(impressions) AS impr, sum(clicks) AS clk
FROM s WHERE ad_name IS NOT NULL GROUP BY ad_name HAVING sum(spend_cents) > 0
ORDER BY sum(spend_cents) DESC, ad_name LIMIT 10
