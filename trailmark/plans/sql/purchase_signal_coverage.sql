-- Daily purchases carrying each matching signal.
WITH kept AS (
  SELECT * FROM purchase_log p
  WHERE transaction_id IS NULL
     OR id = (SELECT min(q.id) FROM purchase_log q WHERE q.transaction_id = p.transaction_id)),
recent AS (SELECT * FROM kept WHERE created_at >= 1780272000)
SELECT DATE '1970-01-01' + CAST(floor(created_at / 86400) AS INTEGER) AS date, count(*) AS purchases,
       count(*) FILTER (WHERE coalesce(hashed_em, '') <> '') AS with_email,
       count(*) FILTER (WHERE coalesce(hashed_ph, '') <> '') AS with_phone,
       count(*) FILTER (WHERE coalesce(fbp, '') <> '') AS with_fbp,
       count(*) FILTER (WHERE coalesce(fbc, '') <> '') AS with_fbc,
       count(*) FILTER (WHERE coalesce(gclid, '') <> '' OR coalesce(gbraid, '') <> '' OR coalesce(wbraid, '') <> '')
         AS with_google_click
FROM kept GROUP BY 1 ORDER BY 1
