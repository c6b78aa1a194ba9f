-- Purchases of the last 30 days split into Meta, Google and organic.
WITH kept AS (
  SELECT * FROM purchase_log p
  WHERE transaction_id IS NULL
     OR id = (SELECT min(q.id) FROM purchase_log q WHERE q.transaction_id = p.transaction_id)),
recent AS (SELECT * FROM kept WHERE created_at >= 1780272000)
, typed AS (
  SELECT CASE WHEN coalesce(fbc, '') <> '' THEN 'meta'
              WHEN coalesce(gclid, '') <> '' OR coalesce(gbraid, '') <> '' OR coalesce(wbraid, '') <> '' THEN 'google'
              ELSE 'organic' END AS source_type, value
  FROM recent),
types(pos, source_type) AS (VALUES (0, 'meta'), (1, 'google'), (2, 'organic'))
SELECT t.source_type, count(x.source_type) AS sales, coalesce(sum(x.value), 0) AS revenue
FROM types t LEFT JOIN typed x ON x.source_type = t.source_type
GROUP BY t.pos, t.source_type ORDER BY t.pos
