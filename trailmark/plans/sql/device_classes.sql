-- Browser, version, operating system and mobility of every conversion request.
WITH u AS (SELECT request_id, coalesce(user_agent, '') AS ua FROM tracker_requests),
b AS (
  SELECT request_id, ua, CASE
    WHEN regexp_matches(ua, '(?i)edg/') THEN 'Edge'
    WHEN regexp_matches(ua, '(?i)opr/') THEN 'Opera'
    WHEN regexp_matches(ua, '(?i)chrome/') AND NOT regexp_matches(ua, '(?i)chromium') THEN 'Chrome'
    WHEN regexp_matches(ua, '(?i)safari/') AND NOT regexp_matches(ua, '(?i)chrome') THEN 'Safari'
    WHEN regexp_matches(ua, '(?i)firefox/') THEN 'Firefox'
    ELSE 'Unknown' END AS browser
  FROM u)
SELECT request_id, browser,
  CASE browser
    WHEN 'Edge' THEN regexp_extract(ua, 'Edg/([0-9.]+)', 1)
    WHEN 'Opera' THEN regexp_extract(ua, 'OPR/([0-9.]+)', 1)
    WHEN 'Chrome' THEN regexp_extract(ua, 'Chrome/([0-9.]+)', 1)
    WHEN 'Safari' THEN regexp_extract(ua, 'Version/([0-9.]+)', 1)
    WHEN 'Firefox' THEN regexp_extract(ua, 'Firefox/([0-9.]+)', 1)
    ELSE '' END AS browser_version,
  CASE
    WHEN regexp_matches(ua, '(?i)windows') THEN 'Windows'
    WHEN regexp_matches(ua, '(?i)mac os x') THEN 'macOS'
    WHEN regexp_matches(ua, '(?i)iphone|ipad') THEN 'iOS'
    WHEN regexp_matches(ua, '(?i)android') THEN 'Android'
    WHEN regexp_matches(ua, '(?i)linux') THEN 'Linux'
    ELSE 'Unknown' END AS os,
  CASE WHEN regexp_matches(ua, '(?i)mobile|android|iphone|ipad') THEN 1 ELSE 0 END AS is_mobile
FROM b
