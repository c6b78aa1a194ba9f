-- Window CRM leads per effective origin.
SELECT effective_origin AS k, count(*) AS n FROM (__LEAD_ATTRIBUTION__) a GROUP BY 1 ORDER BY n DESC, k
