-- Meta spend since the window start, cost per Meta sale, return on spend, last Meta sync.
WITH kept AS (
  SELECT * FROM purchase_log p
  WHERE transaction_id IS NULL
     OR id = (SELECT min(q.id) FROM purchase_log q WHERE q.transaction_id = p.transaction_id)),
recent AS (SELECT * FROM kept WHERE created_at >= 1780272000)
, m AS (SELECT count(*) AS sales, coalesce(sum(value), 0) AS revenue FROM recent WHERE coalesce(fbc, '') <> ''),
s AS (SELECT coalesce(sum(spend_cents), 0) / 100.0 AS spend FROM ad_spend WHERE platform = 'meta' AND date >= DATE '2026-06-01'),
l AS (SELECT max(run_at) AS last_synced_at FROM sync_log WHERE platform = 'meta' AND status = 'ok')
SELECT s.spend AS meta_spend,
       CASE WHEN m.sales > 0 THEN s.spend / m.sales END AS meta_cpa,
       CASE WHEN s.spend > 0 THEN m.revenue / s.spend END AS meta_roas,
       l.last_synced_at
FROM s, m, l
