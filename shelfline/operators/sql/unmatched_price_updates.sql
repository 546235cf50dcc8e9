-- Updates that cannot be applied: unparsable price, else a URL the catalog does not hold.
WITH r AS (
  SELECT update_id, u.site,
         CASE WHEN starts_with(u.url, '/') THEN s.base_url || substr(u.url, 2) ELSE u.url END AS url,
         price, old_price, discount, seq
  FROM (SELECT DISTINCT ON (update_id) * FROM price_updates) u LEFT JOIN shops s ON u.site = s.site
)
SELECT update_id, site, url,
       CASE WHEN (CASE WHEN regexp_matches(regexp_replace(CASE WHEN strpos(replace(price, ',', '.'), '.') = 0 THEN replace(price, ',', '.') ELSE replace(left(replace(price, ',', '.'), length(replace(price, ',', '.')) - strpos(reverse(replace(price, ',', '.')), '.')), '.', '') || substr(replace(price, ',', '.'), length(replace(price, ',', '.')) - strpos(reverse(replace(price, ',', '.')), '.') + 1) END, '[^0-9.]', '', 'g'), '[0-9]') THEN CAST(TRY_CAST(regexp_replace(CASE WHEN strpos(replace(price, ',', '.'), '.') = 0 THEN replace(price, ',', '.') ELSE replace(left(replace(price, ',', '.'), length(replace(price, ',', '.')) - strpos(reverse(replace(price, ',', '.')), '.')), '.', '') || substr(replace(price, ',', '.'), length(replace(price, ',', '.')) - strpos(reverse(replace(price, ',', '.')), '.') + 1) END, '[^0-9.]', '', 'g') AS DECIMAL(38,12)) AS DECIMAL(18,2)) END) IS NULL THEN 'bad_price' ELSE 'unknown_url' END AS reason
FROM r
WHERE (CASE WHEN regexp_matches(regexp_replace(CASE WHEN strpos(replace(price, ',', '.'), '.') = 0 THEN replace(price, ',', '.') ELSE replace(left(replace(price, ',', '.'), length(replace(price, ',', '.')) - strpos(reverse(replace(price, ',', '.')), '.')), '.', '') || substr(replace(price, ',', '.'), length(replace(price, ',', '.')) - strpos(reverse(replace(price, ',', '.')), '.') + 1) END, '[^0-9.]', '', 'g'), '[0-9]') THEN CAST(TRY_CAST(regexp_replace(CASE WHEN strpos(replace(price, ',', '.'), '.') = 0 THEN replace(price, ',', '.') ELSE replace(left(replace(price, ',', '.'), length(replace(price, ',', '.')) - strpos(reverse(replace(price, ',', '.')), '.')), '.', '') || substr(replace(price, ',', '.'), length(replace(price, ',', '.')) - strpos(reverse(replace(price, ',', '.')), '.') + 1) END, '[^0-9.]', '', 'g') AS DECIMAL(38,12)) AS DECIMAL(18,2)) END) IS NULL
   OR NOT EXISTS (SELECT 1 FROM stored_products p WHERE p.site = r.site AND p.url = r.url)
