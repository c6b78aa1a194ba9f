-- Every lead's last stage at the end of each day, found anew for every day.
WITH changes AS (
  SELECT c.lead_id, c.stage, c.changed_at, c.change_id FROM crm_stage_changes c JOIN crm_leads l USING (lead_id)
  WHERE l.deleted_at IS NULL AND c.stage <> ''),
days AS (SELECT unnest(generate_series(DATE '2025-12-31', DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS day),
standing AS (
  SELECT day, lead_id, last(stage ORDER BY changed_at, change_id) AS stage
  FROM days JOIN changes ON changed_at < epoch_ms(day::TIMESTAMP + INTERVAL 1 DAY) GROUP BY day, lead_id),
pairs AS (
  SELECT s.day, s.stage AS today, p.stage AS before
  FROM standing s LEFT JOIN standing p ON p.lead_id = s.lead_id AND p.day + 1 = s.day)
SELECT g.day, g.stage, count(*) FILTER (today = g.stage) AS n,
       count(*) FILTER (today = g.stage AND before IS DISTINCT FROM g.stage) AS entered,
       count(*) FILTER (before = g.stage AND today IS DISTINCT FROM g.stage) AS exited
FROM (SELECT * FROM days, (SELECT DISTINCT stage FROM changes) WHERE day >= DATE '2026-01-01') g
LEFT JOIN pairs p ON p.day = g.day AND (p.today = g.stage OR p.before = g.stage)
GROUP BY g.day, g.stage
