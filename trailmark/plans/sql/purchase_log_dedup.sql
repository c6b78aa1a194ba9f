-- Purchase log without webhook retries: first row per transaction id, every row without one.
SELECT id, transaction_id, created_at, value, currency, product_id
FROM purchase_log p
WHERE transaction_id IS NULL
   OR id = (SELECT min(q.id) FROM purchase_log q WHERE q.transaction_id = p.transaction_id)
