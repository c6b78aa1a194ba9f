-- Products ranked by revenue of kept purchase lines of the last 30 days.
WITH kept AS (
  SELECT * FROM purchase_log p
  WHERE transaction_id IS NULL
     OR id = (SELECT min(q.id) FROM purchase_log q WHERE q.transaction_id = p.transaction_id)),
recent AS (SELECT * FROM kept WHERE created_at >= 1780272000)
, lines AS (SELECT i.* FROM purchase_items i WHERE i.created_at >= 1780272000 AND i.purchase_id IN (SELECT id FROM kept))
SELECT product_id, coalesce(max(product_name), product_id) AS product_name, sum(value) AS revenue,
       count(*) AS sales, avg(value) AS aov, coalesce(max(currency), 'BRL') AS currency
FROM lines GROUP BY product_id ORDER BY revenue DESC, product_id
