-- Building block (not a query): logged conversion events, which are accepted
-- requests but for page views, with the visitor id of the cookie's last _vsid.
SELECT r.request_id AS id, coalesce(c.session_id, '') AS session_id, r.event_name, r.event_id, r.event_time AS timestamp, b.is_bot
FROM __REQUESTS__ r
JOIN (SELECT DISTINCT request_id, is_bot FROM __BOTS__) b USING (request_id)
LEFT JOIN (
  SELECT request_id, arg_max(substr(piece, 7), pos) AS session_id
  FROM (SELECT request_id, trim(unnest(string_split(cookie, ';'))) AS piece,
               unnest(range(len(string_split(cookie, ';')))) AS pos FROM tracker_requests)
  WHERE starts_with(piece, '_vsid=') GROUP BY request_id) c USING (request_id)
WHERE r.accepted AND lower(r.event_name) NOT IN ('pageview', 'page_view')
