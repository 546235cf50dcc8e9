-- One GET request per shop and locale at base_url || locale || '/'.
SELECT sha256(concat_ws(chr(31), site, coalesce(locale, ''), 'GET', url, '')) AS request_id,
       site, locale, 'GET' AS method, url, CAST(NULL AS VARCHAR) AS request_body, 'seed' AS kind,
       CAST(1 AS INTEGER) AS page, CAST(NULL AS VARCHAR) AS category, CAST(NULL AS VARCHAR) AS sub_category
FROM (SELECT site, unnest(locales) AS locale, base_url || unnest(locales) || '/' AS url FROM shops)
