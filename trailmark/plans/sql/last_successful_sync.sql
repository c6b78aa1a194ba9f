-- Last successful sync per platform.
WITH p(pos, platform) AS (VALUES (0, 'meta'), (1, 'google'))
SELECT p.platform, (SELECT max(run_at) FROM sync_log s WHERE s.platform = p.platform AND s.status = 'ok') AS last_synced_at
FROM p ORDER BY p.pos
