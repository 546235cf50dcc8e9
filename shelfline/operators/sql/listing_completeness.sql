-- Per counted listing: the stated page count, the distinct pages captured and the missing page numbers.
WITH live AS (
  SELECT * FROM (
    SELECT DISTINCT * FROM captures
    WHERE status = 200 AND ((body IS NOT NULL AND length(body) > 0) OR content IS NOT NULL)
  )
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY seq DESC, capture_id DESC) = 1
),
rows AS (
  SELECT site, json_extract_string(j, '$.canonical_url') AS listing, (CASE WHEN regexp_full_match(trim(json_extract_string(json_extract(j, '$.search.page'), '$')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(json_extract(j, '$.search.page'), '$')) AS INTEGER) END) AS page,
         (CASE WHEN regexp_full_match(trim(json_extract_string(json_extract(j, '$.nbPages'), '$')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(json_extract(j, '$.nbPages'), '$')) AS INTEGER) END) AS cnt
  FROM (SELECT * FROM (
    SELECT l.*, CASE WHEN json_valid(l.body) THEN CAST(l.body AS JSON) END AS j FROM live l JOIN shops s ON l.site = s.site
    WHERE s.layout = 'search_json' AND l.content IS NULL)
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(json_extract(j, '$.hits')) = 'ARRAY')
  UNION ALL
  SELECT site, regexp_replace(url, '[?#].*$', '') AS listing, (CASE WHEN regexp_full_match(trim(json_extract_string(json_extract(j, '$.search.page'), '$')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(json_extract(j, '$.search.page'), '$')) AS INTEGER) END) AS page,
         (CASE WHEN regexp_full_match(trim(json_extract_string(json_extract(j, '$.pages'), '$')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(json_extract(j, '$.pages'), '$')) AS INTEGER) END) AS cnt
  FROM (SELECT * FROM (
    SELECT l.*, CASE WHEN json_valid(l.body) THEN CAST(l.body AS JSON) END AS j FROM live l JOIN shops s ON l.site = s.site
    WHERE s.layout = 'feed_json' AND l.content IS NULL)
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(json_extract(j, '$.data')) = 'ARRAY')
  UNION ALL
  SELECT site, regexp_replace(url, '[?#].*$', '') AS listing, (CASE WHEN regexp_full_match(trim(json_extract_string(json_extract(j, '$.CurrentPage'), '$')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(json_extract(j, '$.CurrentPage'), '$')) AS INTEGER) END) AS page,
         (CASE WHEN regexp_full_match(trim(json_extract_string(json_extract(j, '$.MaxPage'), '$')), '[+-]?[0-9]+') THEN TRY_CAST(trim(json_extract_string(json_extract(j, '$.MaxPage'), '$')) AS INTEGER) END) AS cnt
  FROM (SELECT * FROM (
    SELECT l.*, CASE WHEN json_valid(l.body) THEN CAST(l.body AS JSON) END AS j FROM live l JOIN shops s ON l.site = s.site
    WHERE s.layout = 'mixed_listing' AND l.content IS NULL)
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(json_extract(j, '$.Products')) = 'ARRAY')
),
g AS (SELECT site, listing, max(cnt) AS expected, list(DISTINCT page) AS captured FROM rows
      WHERE page IS NOT NULL AND cnt IS NOT NULL GROUP BY site, listing)
SELECT site, listing, CAST(expected AS INTEGER) AS pages_expected, CAST(len(captured) AS INTEGER) AS pages_captured,
       list_sort(list_filter(CASE WHEN expected >= 1 THEN range(1, expected + 1) ELSE [] END,
                             lambda x: NOT list_contains(captured, x))) AS missing
FROM g
