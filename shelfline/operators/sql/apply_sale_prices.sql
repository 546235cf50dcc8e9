-- Sale-price rule on every hit of the search shop's search pages.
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
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(json_extract(j, '$.hits')) = 'ARRAY'),
a AS (SELECT request_id, CAST(json_extract(j, '$.hits') AS JSON[]) AS arr FROM p),
h AS (SELECT request_id, unnest(arr) AS h, unnest(range(CAST(len(arr) AS BIGINT))) AS i FROM a),
v AS (SELECT request_id, i, (CASE WHEN json_type(json_extract(h, '$.price')) = 'VARCHAR' THEN CASE WHEN regexp_matches(regexp_replace(CASE WHEN strpos(replace(json_extract_string(json_extract(h, '$.price'), '$'), ',', '.'), '.') = 0 THEN replace(json_extract_string(json_extract(h, '$.price'), '$'), ',', '.') ELSE replace(left(replace(json_extract_string(json_extract(h, '$.price'), '$'), ',', '.'), length(replace(json_extract_string(json_extract(h, '$.price'), '$'), ',', '.')) - strpos(reverse(replace(json_extract_string(json_extract(h, '$.price'), '$'), ',', '.')), '.')), '.', '') || substr(replace(json_extract_string(json_extract(h, '$.price'), '$'), ',', '.'), length(replace(json_extract_string(json_extract(h, '$.price'), '$'), ',', '.')) - strpos(reverse(replace(json_extract_string(json_extract(h, '$.price'), '$'), ',', '.')), '.') + 1) END, '[^0-9.]', '', 'g'), '[0-9]') THEN CAST(TRY_CAST(regexp_replace(CASE WHEN strpos(replace(json_extract_string(json_extract(h, '$.price'), '$'), ',', '.'), '.') = 0 THEN replace(json_extract_string(json_extract(h, '$.price'), '$'), ',', '.') ELSE replace(left(replace(json_extract_string(json_extract(h, '$.price'), '$'), ',', '.'), length(replace(json_extract_string(json_extract(h, '$.price'), '$'), ',', '.')) - strpos(reverse(replace(json_extract_string(json_extract(h, '$.price'), '$'), ',', '.')), '.')), '.', '') || substr(replace(json_extract_string(json_extract(h, '$.price'), '$'), ',', '.'), length(replace(json_extract_string(json_extract(h, '$.price'), '$'), ',', '.')) - strpos(reverse(replace(json_extract_string(json_extract(h, '$.price'), '$'), ',', '.')), '.') + 1) END, '[^0-9.]', '', 'g') AS DECIMAL(38,12)) AS DECIMAL(18,2)) END WHEN json_type(json_extract(h, '$.price')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(TRY_CAST(CAST(json_extract(h, '$.price') AS VARCHAR) AS DECIMAL(38,12)) AS DECIMAL(18,2)) END) AS lst,
             (CASE WHEN json_type(json_extract(h, '$.sale_price')) = 'VARCHAR' THEN CASE WHEN regexp_matches(regexp_replace(CASE WHEN strpos(replace(json_extract_string(json_extract(h, '$.sale_price'), '$'), ',', '.'), '.') = 0 THEN replace(json_extract_string(json_extract(h, '$.sale_price'), '$'), ',', '.') ELSE replace(left(replace(json_extract_string(json_extract(h, '$.sale_price'), '$'), ',', '.'), length(replace(json_extract_string(json_extract(h, '$.sale_price'), '$'), ',', '.')) - strpos(reverse(replace(json_extract_string(json_extract(h, '$.sale_price'), '$'), ',', '.')), '.')), '.', '') || substr(replace(json_extract_string(json_extract(h, '$.sale_price'), '$'), ',', '.'), length(replace(json_extract_string(json_extract(h, '$.sale_price'), '$'), ',', '.')) - strpos(reverse(replace(json_extract_string(json_extract(h, '$.sale_price'), '$'), ',', '.')), '.') + 1) END, '[^0-9.]', '', 'g'), '[0-9]') THEN CAST(TRY_CAST(regexp_replace(CASE WHEN strpos(replace(json_extract_string(json_extract(h, '$.sale_price'), '$'), ',', '.'), '.') = 0 THEN replace(json_extract_string(json_extract(h, '$.sale_price'), '$'), ',', '.') ELSE replace(left(replace(json_extract_string(json_extract(h, '$.sale_price'), '$'), ',', '.'), length(replace(json_extract_string(json_extract(h, '$.sale_price'), '$'), ',', '.')) - strpos(reverse(replace(json_extract_string(json_extract(h, '$.sale_price'), '$'), ',', '.')), '.')), '.', '') || substr(replace(json_extract_string(json_extract(h, '$.sale_price'), '$'), ',', '.'), length(replace(json_extract_string(json_extract(h, '$.sale_price'), '$'), ',', '.')) - strpos(reverse(replace(json_extract_string(json_extract(h, '$.sale_price'), '$'), ',', '.')), '.') + 1) END, '[^0-9.]', '', 'g') AS DECIMAL(38,12)) AS DECIMAL(18,2)) END WHEN json_type(json_extract(h, '$.sale_price')) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(TRY_CAST(CAST(json_extract(h, '$.sale_price') AS VARCHAR) AS DECIMAL(38,12)) AS DECIMAL(18,2)) END) AS sale FROM h)
SELECT request_id, CAST(i AS INTEGER) AS position,
       CASE WHEN sale IS NOT NULL AND sale <> 0 THEN sale ELSE lst END AS price,
       CASE WHEN sale IS NOT NULL AND sale <> 0 THEN lst END AS old_price,
       CASE WHEN sale IS NOT NULL AND sale <> 0 AND CAST(lst AS DOUBLE) <> 0
            THEN CAST(CAST(trunc((CAST(lst AS DOUBLE) - CAST(sale AS DOUBLE)) * 100.0 / CAST(lst AS DOUBLE)) AS INTEGER) AS VARCHAR) || '%'
       END AS discount
FROM v
