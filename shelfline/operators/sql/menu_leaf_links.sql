-- Sub-family links of the mixed shop's JSON menu, or the family's own link when it has none.
WITH live AS (
  SELECT * FROM (
    SELECT DISTINCT * FROM captures
    WHERE status = 200 AND ((body IS NOT NULL AND length(body) > 0) OR content IS NOT NULL)
  )
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY seq DESC, capture_id DESC) = 1
),
p AS (SELECT * FROM (
    SELECT l.*, CASE WHEN json_valid(l.body) THEN CAST(l.body AS JSON) END AS j FROM live l JOIN shops s ON l.site = s.site
    WHERE s.layout = 'mixed_listing' AND l.content IS NULL)
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(json_extract(j, '$.Categories')) = 'ARRAY'),
c AS (SELECT request_id, unnest(CAST(json_extract(j, '$.Categories') AS JSON[])) AS c,
             unnest(range(CAST(json_array_length(json_extract(j, '$.Categories')) AS BIGINT))) AS a FROM p),
co AS (SELECT request_id, a, unnest(CAST(json_extract(c, '$.Columns') AS JSON[])) AS col,
              unnest(range(CAST(coalesce(json_array_length(json_extract(c, '$.Columns')), 0) AS BIGINT))) AS b
       FROM c WHERE json_type(json_extract(c, '$.Columns')) = 'ARRAY'),
fa AS (SELECT request_id, a, b, unnest(CAST(json_extract(col, '$.Families') AS JSON[])) AS f,
              unnest(range(CAST(coalesce(json_array_length(json_extract(col, '$.Families')), 0) AS BIGINT))) AS fi
       FROM co WHERE json_type(json_extract(col, '$.Families')) = 'ARRAY'),
subs AS (SELECT request_id, a, b, fi, f,
                CASE WHEN json_type(json_extract(f, '$.SubFamilies')) = 'ARRAY'
                     THEN json_array_length(json_extract(f, '$.SubFamilies')) ELSE 0 END AS n FROM fa),
rows AS (
  SELECT request_id, a, b, fi, -1 AS s, json_extract_string(f, '$.Link') AS link FROM subs WHERE n = 0
  UNION ALL
  SELECT request_id, a, b, fi, s, json_extract_string(sub, '$.Link') AS link FROM (
    SELECT request_id, a, b, fi, unnest(CAST(json_extract(f, '$.SubFamilies') AS JSON[])) AS sub,
           unnest(range(CAST(n AS BIGINT))) AS s FROM subs WHERE n > 0)
)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY a, b, fi, s) - 1 AS INTEGER) AS position,
       link
FROM rows WHERE link IS NOT NULL AND link <> ''
