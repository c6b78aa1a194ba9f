-- Building block (not a query): distinct page hits with their path, request
-- host, query string and the last value of every cookie name, per header.
hits AS (SELECT DISTINCT ON (hit_id) * FROM page_hits ORDER BY hit_id),
pieces AS (
  SELECT hit_id, 'c' AS src, unnest(string_split(coalesce(cookie, ''), ';')) AS piece,
         unnest(range(len(string_split(coalesce(cookie, ''), ';')))) AS pos FROM hits
  UNION ALL
  SELECT hit_id, 'i' AS src, unnest(string_split(coalesce(issued_cookie, ''), ';')) AS piece,
         unnest(range(len(string_split(coalesce(issued_cookie, ''), ';')))) AS pos FROM hits),
kv AS (
  SELECT hit_id, src, pos, trim(split_part(trim(piece), '=', 1)) AS name,
         CASE WHEN strpos(trim(piece), '=') > 0 THEN substr(trim(piece), strpos(trim(piece), '=') + 1) ELSE '' END AS value
  FROM pieces),
last_kv AS (SELECT hit_id, src, name, arg_max(value, pos) AS value FROM kv WHERE name <> '' GROUP BY ALL),
ck AS (
  SELECT hit_id,
    max(value) FILTER (WHERE src = 'c' AND name = '_vsid') AS c_vsid,
    max(value) FILTER (WHERE src = 'i' AND name = '_vsid') AS i_vsid,
    max(value) FILTER (WHERE src = 'c' AND name = '_veid') AS c_veid,
    max(value) FILTER (WHERE src = 'i' AND name = '_veid') AS i_veid,
    max(value) FILTER (WHERE src = 'c' AND name = '_fbp') AS c_fbp,
    max(value) FILTER (WHERE src = 'i' AND name = '_fbp') AS i_fbp,
    max(value) FILTER (WHERE src = 'c' AND name = '_fbc') AS c_fbc,
    max(value) FILTER (WHERE src = 'i' AND name = '_fbc') AS i_fbc,
    max(value) FILTER (WHERE src = 'c' AND name = '_ga') AS c_ga,
    count(*) FILTER (WHERE src = 'c') AS c_names
  FROM last_kv GROUP BY hit_id),
e AS (
  SELECT h.*,
    regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1) AS path,
    lower(split_part(CASE WHEN coalesce(host, '') <> '' THEN host
                          ELSE regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1) END, ':', 1)) AS rhost,
    regexp_extract(url, '^[^?#]*\?([^#]*)', 1) AS q
  FROM hits h),
d AS (
  SELECT e.*,
    CASE WHEN regexp_matches(path, '(?i)\.(js|css|png|jpg|jpeg|gif|svg|ico|woff|woff2|ttf|eot|map|json|webp|avif|mp4|webm|pdf|xml|txt|robots)$')
              OR starts_with(path, '/tracker') OR starts_with(path, '/analytics') OR starts_with(path, '/scripts/')
              OR starts_with(path, '/webhook/') OR starts_with(path, '/checkout-session') OR starts_with(path, '/api/')
              OR starts_with(path, '/dash') THEN 'ignored'
         WHEN path NOT IN ('/', '/index.html') THEN 'gone'
         WHEN rhost = 'example.com.br' THEN 'redirect'
         ELSE 'tracked' END AS disposition,
    regexp_extract('?' || q, '[?&]fbclid=([^&]*)', 1) AS fbclid,
    regexp_extract('?' || q, '[?&]gclid=([^&]*)', 1) AS gclid,
    regexp_extract('?' || q, '[?&]msclkid=([^&]*)', 1) AS msclkid,
    list_filter(string_split(q, '&'), lambda p: split_part(p, '=', 1) = 'utm_source')[1] AS p_source,
    list_filter(string_split(q, '&'), lambda p: split_part(p, '=', 1) = 'utm_medium')[1] AS p_medium,
    list_filter(string_split(q, '&'), lambda p: split_part(p, '=', 1) = 'utm_campaign')[1] AS p_campaign,
    list_filter(string_split(q, '&'), lambda p: split_part(p, '=', 1) = 'utm_content')[1] AS p_content,
    list_filter(string_split(q, '&'), lambda p: split_part(p, '=', 1) = 'utm_term')[1] AS p_term
  FROM e),
enriched AS (
  SELECT d.*, ck.*  EXCLUDE (hit_id),
    coalesce(url_decode(replace(CASE WHEN strpos(p_source, '=') > 0 THEN substr(p_source, strpos(p_source, '=') + 1) ELSE '' END, '+', ' ')), '') AS utm_source,
    coalesce(url_decode(replace(CASE WHEN strpos(p_medium, '=') > 0 THEN substr(p_medium, strpos(p_medium, '=') + 1) ELSE '' END, '+', ' ')), '') AS utm_medium,
    coalesce(url_decode(replace(CASE WHEN strpos(p_campaign, '=') > 0 THEN substr(p_campaign, strpos(p_campaign, '=') + 1) ELSE '' END, '+', ' ')), '') AS utm_campaign,
    coalesce(url_decode(replace(CASE WHEN strpos(p_content, '=') > 0 THEN substr(p_content, strpos(p_content, '=') + 1) ELSE '' END, '+', ' ')), '') AS utm_content,
    coalesce(url_decode(replace(CASE WHEN strpos(p_term, '=') > 0 THEN substr(p_term, strpos(p_term, '=') + 1) ELSE '' END, '+', ' ')), '') AS utm_term,
    CASE WHEN coalesce(c_vsid, '') <> '' THEN c_vsid WHEN coalesce(i_vsid, '') <> '' THEN i_vsid
         ELSE sha256(CAST(d.hit_id AS VARCHAR)) END AS session_id,
    CASE WHEN coalesce(c_vsid, '') <> '' THEN 'cookie' WHEN coalesce(i_vsid, '') <> '' THEN 'issued' ELSE 'derived' END AS id_source,
    CASE WHEN coalesce(c_veid, '') <> '' THEN c_veid WHEN coalesce(i_veid, '') <> '' THEN i_veid ELSE '' END AS external_id,
    CASE WHEN coalesce(c_fbp, '') <> '' THEN c_fbp WHEN coalesce(i_fbp, '') <> '' THEN i_fbp ELSE '' END AS fbp,
    CASE WHEN coalesce(i_fbc, '') <> '' THEN i_fbc WHEN coalesce(c_fbc, '') <> '' THEN c_fbc ELSE '' END AS fbc
  FROM d LEFT JOIN ck ON ck.hit_id = d.hit_id)
