-- Headline figures of May 2026 and of the 31 days before it.
WITH ranges AS (SELECT * FROM (VALUES ('now', DATE '2026-05-01', DATE '2026-05-31'), ('then', DATE '2026-03-31', DATE '2026-04-30')) r(period, first_day, last_day)),
bounds AS (SELECT *, epoch(first_day)::BIGINT AS start, epoch(last_day)::BIGINT + 86399 AS stop FROM ranges),
channels AS (__SESSION_CHANNEL__),
spend AS (
  SELECT period, coalesce(sum(spend_cents) FILTER (WHERE platform IN ('meta', 'google')), 0) / 100.0 AS total_invest,
         coalesce(sum(clicks) FILTER (WHERE platform = 'meta'), 0) AS meta_clicks, coalesce(sum(clicks) FILTER (WHERE platform = 'google'), 0) AS google_clicks
  FROM bounds LEFT JOIN ad_spend ON date BETWEEN first_day AND last_day GROUP BY period),
views AS (SELECT period, count(created_at) AS lp_views FROM bounds LEFT JOIN __SESSIONS__ s ON created_at BETWEEN start AND stop GROUP BY period),
leads AS (
  SELECT period, lead_id, stage, sale_value, quote_value, coalesce(c.channel, origin) AS origin
  FROM bounds JOIN crm_leads ON first_seen_at BETWEEN start * 1000 AND stop * 1000 AND deleted_at IS NULL
  LEFT JOIN channels c ON c.session_id = web_ref AND web_ref <> ''),
crm AS (
  SELECT period, count(lead_id) AS total, count(*) FILTER (WHERE origin = 'meta') AS leads_meta, count(*) FILTER (WHERE origin = 'google') AS leads_google,
         count(*) FILTER (WHERE stage = 'qualificado') AS qualified, count(*) FILTER (WHERE stage = 'ganho') AS sales,
         coalesce(sum(sale_value) FILTER (WHERE stage = 'ganho'), 0) AS won_revenue, coalesce(sum(quote_value) FILTER (WHERE stage = 'orcado'), 0) AS pending_revenue
  FROM bounds LEFT JOIN leads USING (period) GROUP BY period),
figures AS (SELECT *, CASE WHEN total > 0 THEN total_invest / total ELSE 0 END AS cpl FROM spend JOIN views USING (period) JOIN crm USING (period)),
rows AS (UNPIVOT (SELECT period, COLUMNS(* EXCLUDE (period))::DOUBLE FROM figures) ON COLUMNS(* EXCLUDE (period)) INTO NAME kpi VALUE v),
sides AS (SELECT kpi, max(v) FILTER (WHERE period = 'now') AS current, max(v) FILTER (WHERE period = 'then') AS previous FROM rows GROUP BY kpi)
SELECT kpi, current, previous, CASE WHEN previous <> 0 THEN current / previous - 1 END AS change FROM sides
