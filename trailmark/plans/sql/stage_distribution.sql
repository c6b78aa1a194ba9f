-- The five known stages, zero-filled, with each one's share of the largest.
WITH stages(pos, k, label) AS (
  VALUES (0, 'novo', 'Novo'), (1, 'qualificado', 'Qualificado'), (2, 'orcado', 'Orçado'),
         (3, 'ganho', 'Ganho'), (4, 'perdido', 'Perdido')),
counts AS (
  SELECT stage, count(*) AS n FROM crm_leads
  WHERE deleted_at IS NULL AND first_seen_at BETWEEN 1780272000000 AND 1782864000000
  GROUP BY stage),
filled AS (
  SELECT s.pos, s.k, s.label, coalesce(c.n, 0) AS n FROM stages s LEFT JOIN counts c ON c.stage = s.k)
SELECT k, label, n,
       CAST(floor(100.0 * n / greatest(1, (SELECT max(n) FROM filled)) + 0.5) AS INTEGER) AS pct_of_max
FROM filled ORDER BY pos
