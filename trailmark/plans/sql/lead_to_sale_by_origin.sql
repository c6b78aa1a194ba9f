-- Leads, leads won, win rate, won value and mean won value per effective origin.
SELECT effective_origin AS origin,
       count(*) AS leads,
       count(*) FILTER (WHERE stage = 'ganho') AS won,
       count(*) FILTER (WHERE stage = 'ganho') / count(*) AS win_rate,
       coalesce(sum(CASE WHEN stage = 'ganho' THEN CAST(coalesce(sale_value, 0) AS DECIMAL(38, 6)) END), 0)::DOUBLE AS won_value,
       CASE WHEN count(*) FILTER (WHERE stage = 'ganho') > 0
            THEN sum(CASE WHEN stage = 'ganho' THEN CAST(coalesce(sale_value, 0) AS DECIMAL(38, 6)) END)::DOUBLE
                 / count(*) FILTER (WHERE stage = 'ganho') END AS avg_won_value
FROM (__LEAD_ATTRIBUTION__) a
GROUP BY 1
ORDER BY leads DESC, origin
