-- Daily investment of all platforms in the report window.
WITH s AS (SELECT * FROM ad_spend WHERE date BETWEEN DATE '2026-06-01' AND DATE '2026-07-01')
SELECT date, sum(spend_cents) / 100.0 AS invest FROM s GROUP BY date ORDER BY date
