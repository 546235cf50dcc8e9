-- Links of the first section of the first data block of the search shop's static pages, appended to the page URL.
WITH live AS (
  SELECT * FROM (
    SELECT DISTINCT * FROM captures
    WHERE status = 200 AND ((body IS NOT NULL AND length(body) > 0) OR content IS NOT NULL)
  )
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY seq DESC, capture_id DESC) = 1
),
p AS (SELECT * FROM (
    SELECT l.*, CASE WHEN json_valid(l.body) THEN CAST(l.body AS JSON) END AS j FROM live l JOIN shops s ON l.site = s.site
    WHERE s.layout = 'search_json' AND l.content IS NULL)
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_extract_string(j, '$.type') = 'static'
      AND json_type(json_extract(j, '$.data[0].sections[0].sectionLinks')) = 'ARRAY'),
a AS (SELECT request_id, url, CAST(json_extract(j, '$.data[0].sections[0].sectionLinks') AS JSON[]) AS arr FROM p),
e AS (SELECT request_id, url, unnest(arr) AS e, unnest(range(CAST(len(arr) AS BIGINT))) AS i FROM a)
SELECT request_id, CAST(i AS INTEGER) AS position, url || json_extract_string(e, '$.url') AS url
FROM e WHERE json_type(json_extract(e, '$.url')) = 'VARCHAR'
