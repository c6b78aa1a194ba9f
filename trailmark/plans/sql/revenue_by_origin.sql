-- Won revenue and won leads per effective origin.
SELECT effective_origin AS k, sum(coalesce(sale_value, 0)) AS won, count(*) AS n
FROM (__LEAD_ATTRIBUTION__) a WHERE stage = 'ganho' GROUP BY 1 ORDER BY won DESC, k
