-- Revenue and sales per UTC day of the last 30 days.
WITH kept AS (
  SELECT * FROM purchase_log p
  WHERE transaction_id IS NULL
     OR id = (SELECT min(q.id) FROM purchase_log q WHERE q.transaction_id = p.transaction_id)),
recent AS (SELECT * FROM kept WHERE created_at >= 1780272000)
SELECT DATE '1970-01-01' + CAST(floor(created_at / 86400) AS INTEGER) AS date,
       coalesce(sum(value), 0) AS revenue, count(*) AS sales
FROM recent GROUP BY 1 ORDER BY 1
