-- The feed shop's highlight lines joined by newlines, per data[] entry ('' for none).
WITH live AS (
  SELECT * FROM (
    SELECT DISTINCT * FROM captures
    WHERE status = 200 AND ((body IS NOT NULL AND length(body) > 0) OR content IS NOT NULL)
  )
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY seq DESC, capture_id DESC) = 1
),
p AS (SELECT * FROM (
    SELECT l.*, CASE WHEN json_valid(l.body) THEN CAST(l.body AS JSON) END AS j FROM live l JOIN shops s ON l.site = s.site
    WHERE s.layout = 'feed_json' AND l.content IS NULL)
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(json_extract(j, '$.data')) = 'ARRAY'),
a AS (SELECT request_id, CAST(json_extract(j, '$.data') AS JSON[]) AS arr FROM p),
e AS (SELECT request_id, unnest(arr) AS e, unnest(range(CAST(len(arr) AS BIGINT))) AS i FROM a)
SELECT request_id, CAST(i AS INTEGER) AS position, json_extract_string(e, '$.sku') AS sku,
       coalesce(array_to_string(list_filter(CAST(json_extract(e, '$.highlights') AS VARCHAR[]), lambda x: x IS NOT NULL),
                                chr(10)), '') AS specs
FROM e
