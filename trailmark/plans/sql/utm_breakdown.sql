-- Revenue of the last 30 days by utm_source label.
WITH kept AS (
  SELECT * FROM purchase_log p
  WHERE transaction_id IS NULL
     OR id = (SELECT min(q.id) FROM purchase_log q WHERE q.transaction_id = p.transaction_id)),
recent AS (SELECT * FROM kept WHERE created_at >= 1780272000)
SELECT CASE WHEN utm_source IS NULL OR utm_source = '' THEN '(not set)' ELSE utm_source END AS value,
       count(*) AS sales, coalesce(sum(value), 0) AS revenue, coalesce(avg(value), 0) AS aov
FROM recent GROUP BY 1 ORDER BY revenue DESC, value
