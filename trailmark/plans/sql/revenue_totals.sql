-- Revenue, sales and average order value of the last 30 days.
WITH kept AS (
  SELECT * FROM purchase_log p
  WHERE transaction_id IS NULL
     OR id = (SELECT min(q.id) FROM purchase_log q WHERE q.transaction_id = p.transaction_id)),
recent AS (SELECT * FROM kept WHERE created_at >= 1780272000)
SELECT coalesce(sum(value), 0) AS gross, count(*) AS sales, coalesce(avg(value), 0) AS aov,
       coalesce(max(currency), 'BRL') AS currency
FROM recent
