-- The ten keywords with the highest cost in the report window, with leads and cost per lead.
WITH g AS (
  SELECT keyword, sum(cost_cents) AS cents, sum(clicks) AS clicks, fsum(conversions) AS conv
  FROM keyword_stats WHERE date BETWEEN DATE '2026-06-01' AND DATE '2026-07-01'
  GROUP BY keyword HAVING sum(cost_cents) > 0 OR sum(clicks) > 0
  ORDER BY cents DESC, keyword LIMIT 10)
SELECT keyword AS kw, CAST(floor(conv + 0.5) AS BIGINT) AS leads, clicks, cents / 100.0 AS cost,
       CASE WHEN floor(conv + 0.5) > 0 THEN (cents / 100.0) / floor(conv + 0.5) ELSE 0 END AS cpl
FROM g ORDER BY cents DESC, keyword
