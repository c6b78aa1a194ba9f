-- Sync runs per platform and UTC day with failures, rows, mean duration and last error.
SELECT platform, DATE '1970-01-01' + CAST(floor(run_at / 86400) AS INTEGER) AS day, count(*) AS runs,
       count(*) FILTER (WHERE status = 'error') AS errors, sum(coalesce(rows_upserted, 0)) AS rows_upserted,
       avg(duration_ms) AS avg_duration_ms,
       arg_max_null(error_message, (run_at, id)) FILTER (WHERE status = 'error') AS last_error
FROM sync_log GROUP BY 1, 2 ORDER BY 1, 2
