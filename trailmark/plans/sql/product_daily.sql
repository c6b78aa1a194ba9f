-- Daily sales and revenue per product of kept purchase lines of the last 30 days.
WITH kept AS (
  SELECT * FROM purchase_log p
  WHERE transaction_id IS NULL
     OR id = (SELECT min(q.id) FROM purchase_log q WHERE q.transaction_id = p.transaction_id)),
recent AS (SELECT * FROM kept WHERE created_at >= 1780272000)
, lines AS (SELECT i.* FROM purchase_items i WHERE i.created_at >= 1780272000 AND i.purchase_id IN (SELECT id FROM kept))
SELECT DATE '1970-01-01' + CAST(floor(created_at / 86400) AS INTEGER) AS date, product_id,
       coalesce(max(product_name), product_id) AS product_name, count(*) AS sales, sum(value) AS revenue
FROM lines GROUP BY 1, 2 ORDER BY 1, 2
