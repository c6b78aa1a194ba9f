-- Event ids logged more than once under the same name.
SELECT event_name, event_id, count(*) AS n_rows, min(id) AS first_id, max(id) AS last_id,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM __EVENTS__ GROUP BY ALL HAVING count(*) > 1
