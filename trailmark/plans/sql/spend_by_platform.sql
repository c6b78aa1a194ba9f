-- Meta and Google investment and clicks in the report window.
WITH s AS (SELECT * FROM ad_spend WHERE date BETWEEN DATE '2026-06-01' AND DATE '2026-07-01')
SELECT coalesce(sum(spend_cents) FILTER (WHERE platform = 'meta'), 0) / 100.0 AS meta_invest,
       coalesce(sum(spend_cents) FILTER (WHERE platform = 'google'), 0) / 100.0 AS google_invest,
       (coalesce(sum(spend_cents) FILTER (WHERE platform = 'meta'), 0)
        + coalesce(sum(spend_cents) FILTER (WHERE platform = 'google'), 0)) / 100.0 AS total_invest,
       coalesce(sum(clicks) FILTER (WHERE platform = 'meta'), 0) AS meta_clicks,
       coalesce(sum(clicks) FILTER (WHERE platform = 'google'), 0) AS google_clicks
FROM s
