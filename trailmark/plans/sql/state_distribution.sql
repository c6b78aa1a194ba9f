-- All 27 state codes, zero-filled, with each one's share of the busiest state value.
WITH codes(pos, k) AS (
  SELECT i, code FROM (SELECT unnest(['AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA',
                                      'PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO']) AS code,
                              unnest(range(27)) AS i)),
counts AS (
  SELECT uf, count(*) AS n FROM crm_leads
  WHERE deleted_at IS NULL AND first_seen_at BETWEEN 1780272000000 AND 1782864000000
    AND uf IS NOT NULL AND uf <> ''
  GROUP BY uf)
SELECT c.k, c.k AS label, coalesce(n.n, 0) AS n,
       CAST(floor(100.0 * coalesce(n.n, 0) / greatest(1, coalesce((SELECT max(n) FROM counts), 0)) + 0.5) AS INTEGER)
         AS pct_of_max
FROM codes c LEFT JOIN counts n ON n.uf = c.k
ORDER BY c.pos
