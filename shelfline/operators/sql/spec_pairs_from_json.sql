-- One pair per entry of product.specifications[] on the search shop's product detail captures.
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
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(json_extract(j, '$.product')) = 'OBJECT'),
a AS (SELECT request_id, CAST(json_extract(j, '$.product.specifications') AS JSON[]) AS arr FROM p
      WHERE json_type(json_extract(j, '$.product.specifications')) = 'ARRAY')
SELECT request_id, CAST(i AS INTEGER) AS pos, json_extract_string(e, '$.name') AS key,
       json_extract_string(e, '$.value') AS value
FROM (SELECT request_id, unnest(arr) AS e, unnest(range(CAST(len(arr) AS BIGINT))) AS i FROM a)
