-- Stored rows whose price, old price or discount text the latest updates change, before and after.
WITH refreshed AS (
WITH r AS (
  SELECT update_id, u.site,
         CASE WHEN starts_with(u.url, '/') THEN s.base_url || substr(u.url, 2) ELSE u.url END AS url,
         price, old_price, discount, seq
  FROM (SELECT DISTINCT ON (update_id) * FROM price_updates) u LEFT JOIN shops s ON u.site = s.site
),
n AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(CASE WHEN strpos(replace(price, ',', '.'), '.') = 0 THEN replace(price, ',', '.') ELSE replace(left(replace(price, ',', '.'), length(replace(price, ',', '.')) - strpos(reverse(replace(price, ',', '.')), '.')), '.', '') || substr(replace(price, ',', '.'), length(replace(price, ',', '.')) - strpos(reverse(replace(price, ',', '.')), '.') + 1) END, '[^0-9.]', '', 'g'), '[0-9]') THEN CAST(TRY_CAST(regexp_replace(CASE WHEN strpos(replace(price, ',', '.'), '.') = 0 THEN replace(price, ',', '.') ELSE replace(left(replace(price, ',', '.'), length(replace(price, ',', '.')) - strpos(reverse(replace(price, ',', '.')), '.')), '.', '') || substr(replace(price, ',', '.'), length(replace(price, ',', '.')) - strpos(reverse(replace(price, ',', '.')), '.') + 1) END, '[^0-9.]', '', 'g') AS DECIMAL(38,12)) AS DECIMAL(18,2)) END AS np, CASE WHEN regexp_matches(regexp_replace(CASE WHEN strpos(replace(old_price, ',', '.'), '.') = 0 THEN replace(old_price, ',', '.') ELSE replace(left(replace(old_price, ',', '.'), length(replace(old_price, ',', '.')) - strpos(reverse(replace(old_price, ',', '.')), '.')), '.', '') || substr(replace(old_price, ',', '.'), length(replace(old_price, ',', '.')) - strpos(reverse(replace(old_price, ',', '.')), '.') + 1) END, '[^0-9.]', '', 'g'), '[0-9]') THEN CAST(TRY_CAST(regexp_replace(CASE WHEN strpos(replace(old_price, ',', '.'), '.') = 0 THEN replace(old_price, ',', '.') ELSE replace(left(replace(old_price, ',', '.'), length(replace(old_price, ',', '.')) - strpos(reverse(replace(old_price, ',', '.')), '.')), '.', '') || substr(replace(old_price, ',', '.'), length(replace(old_price, ',', '.')) - strpos(reverse(replace(old_price, ',', '.')), '.') + 1) END, '[^0-9.]', '', 'g') AS DECIMAL(38,12)) AS DECIMAL(18,2)) END AS nold FROM r),
w AS (
  SELECT site, url, np, nold, discount FROM n WHERE np IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site, url ORDER BY seq DESC, update_id DESC) = 1
),
j AS (
  SELECT p.*, w.site IS NOT NULL AS matched,
         CAST(w.np AS VARCHAR) AS u_price, coalesce(CAST(w.nold AS VARCHAR), '') AS u_old,
         coalesce(w.discount, '') AS u_discount
  FROM stored_products p LEFT JOIN w ON p.site = w.site AND p.url = w.url
)
SELECT row_id, site, url, name, category, sub_category, ean,
       CASE WHEN matched THEN u_price ELSE price END AS price,
       CASE WHEN matched THEN u_old ELSE old_price END AS old_price,
       currency,
       CASE WHEN matched THEN u_discount ELSE discount END AS discount,
       brand_name, image_url, image_path, found_on, specs, insert_date,
       CASE WHEN matched AND (price IS DISTINCT FROM u_price OR old_price IS DISTINCT FROM u_old
                              OR discount IS DISTINCT FROM u_discount)
            THEN TIMESTAMPTZ '2026-12-01 00:00:00+00' ELSE update_date END AS update_date
FROM j
)
SELECT s.row_id, s.site, s.url, s.price AS price_before, f.price AS price_after,
       s.old_price AS old_price_before, f.old_price AS old_price_after,
       s.discount AS discount_before, f.discount AS discount_after
FROM stored_products s JOIN refreshed f ON s.row_id = f.row_id
WHERE s.price IS DISTINCT FROM f.price OR s.old_price IS DISTINCT FROM f.old_price
   OR s.discount IS DISTINCT FROM f.discount
