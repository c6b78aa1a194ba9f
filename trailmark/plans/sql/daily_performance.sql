-- Daily investment aligned with daily CRM leads and cost per lead.
WITH s AS (SELECT date, sum(spend_cents) / 100.0 AS invest FROM ad_spend
           WHERE date BETWEEN DATE '2026-06-01' AND DATE '2026-07-01' GROUP BY date),
l AS (SELECT DATE '1970-01-01' + CAST(floor(first_seen_at / 86400000) AS INTEGER) AS date, count(*) AS n
      FROM crm_leads WHERE deleted_at IS NULL AND first_seen_at BETWEEN 1780272000000 AND 1782864000000 GROUP BY 1)
SELECT coalesce(s.date, l.date) AS date, coalesce(s.invest, 0) AS invest, coalesce(l.n, 0) AS leads,
       CASE WHEN coalesce(l.n, 0) > 0 THEN coalesce(s.invest, 0) / l.n ELSE 0 END AS cpl
FROM s FULL OUTER JOIN l ON s.date = l.date ORDER BY 1
