-- Next page URLs of counted JSON listings (feed pages and the mixed shop's JSON listings).
WITH live AS (
  SELECT * FROM (
    SELECT DISTINCT * FROM captures
    WHERE status = 200 AND ((body IS NOT NULL AND length(body) > 0) OR content IS NOT NULL)
  )
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY seq DESC, capture_id DESC) = 1
),
f AS (SELECT request_id, site, url, (CASE WHEN regexp_full_match(trim(json_extract_string(json_extract(j, '$.search.page'), '$')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(json_extract(j, '$.search.page'), '$')) AS INTEGER) END) AS cur,
             (CASE WHEN regexp_full_match(trim(json_extract_string(json_extract(j, '$.pages'), '$')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(json_extract(j, '$.pages'), '$')) AS INTEGER) END) AS last
      FROM (SELECT * FROM (
    SELECT l.*, CASE WHEN json_valid(l.body) THEN CAST(l.body AS JSON) END AS j FROM live l JOIN shops s ON l.site = s.site
    WHERE s.layout = 'feed_json' AND l.content IS NULL)
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(json_extract(j, '$.data')) = 'ARRAY')),
m AS (SELECT request_id, site, url, (CASE WHEN regexp_full_match(trim(json_extract_string(json_extract(j, '$.CurrentPage'), '$')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(json_extract(j, '$.CurrentPage'), '$')) AS INTEGER) END) AS cur,
             (CASE WHEN regexp_full_match(trim(json_extract_string(json_extract(j, '$.MaxPage'), '$')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(json_extract(j, '$.MaxPage'), '$')) AS INTEGER) END) AS last
      FROM (SELECT * FROM (
    SELECT l.*, CASE WHEN json_valid(l.body) THEN CAST(l.body AS JSON) END AS j FROM live l JOIN shops s ON l.site = s.site
    WHERE s.layout = 'mixed_listing' AND l.content IS NULL)
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(json_extract(j, '$.Products')) = 'ARRAY')),
r AS (SELECT *, regexp_replace(regexp_replace(url, '([?&])page=[^&#]*&?', '\1', 'g'), '[?&]$', '') AS np
      FROM (SELECT * FROM f UNION ALL SELECT * FROM m))
SELECT request_id, site, np || CASE WHEN contains(np, '?') THEN '&' ELSE '?' END || 'page=' || CAST(cur + 1 AS VARCHAR)
       AS next_url
FROM r WHERE cur IS NOT NULL AND last IS NOT NULL AND last > 0 AND cur < last
