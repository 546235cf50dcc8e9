-- Price texts of each update by the catalog's separator rule.
SELECT update_id, price AS price_raw,
  CASE WHEN regexp_matches(regexp_replace(CASE WHEN strpos(replace(price, ',', '.'), '.') = 0 THEN replace(price, ',', '.') ELSE replace(left(replace(price, ',', '.'), length(replace(price, ',', '.')) - strpos(reverse(replace(price, ',', '.')), '.')), '.', '') || substr(replace(price, ',', '.'), length(replace(price, ',', '.')) - strpos(reverse(replace(price, ',', '.')), '.') + 1) END, '[^0-9.]', '', 'g'), '[0-9]') THEN CAST(TRY_CAST(regexp_replace(CASE WHEN strpos(replace(price, ',', '.'), '.') = 0 THEN replace(price, ',', '.') ELSE replace(left(replace(price, ',', '.'), length(replace(price, ',', '.')) - strpos(reverse(replace(price, ',', '.')), '.')), '.', '') || substr(replace(price, ',', '.'), length(replace(price, ',', '.')) - strpos(reverse(replace(price, ',', '.')), '.') + 1) END, '[^0-9.]', '', 'g') AS DECIMAL(38,12)) AS DECIMAL(18,2)) END AS price,
  CASE WHEN regexp_matches(regexp_replace(CASE WHEN strpos(replace(old_price, ',', '.'), '.') = 0 THEN replace(old_price, ',', '.') ELSE replace(left(replace(old_price, ',', '.'), length(replace(old_price, ',', '.')) - strpos(reverse(replace(old_price, ',', '.')), '.')), '.', '') || substr(replace(old_price, ',', '.'), length(replace(old_price, ',', '.')) - strpos(reverse(replace(old_price, ',', '.')), '.') + 1) END, '[^0-9.]', '', 'g'), '[0-9]') THEN CAST(TRY_CAST(regexp_replace(CASE WHEN strpos(replace(old_price, ',', '.'), '.') = 0 THEN replace(old_price, ',', '.') ELSE replace(left(replace(old_price, ',', '.'), length(replace(old_price, ',', '.')) - strpos(reverse(replace(old_price, ',', '.')), '.')), '.', '') || substr(replace(old_price, ',', '.'), length(replace(old_price, ',', '.')) - strpos(reverse(replace(old_price, ',', '.')), '.') + 1) END, '[^0-9.]', '', 'g') AS DECIMAL(38,12)) AS DECIMAL(18,2)) END AS old_price
FROM (SELECT DISTINCT ON (update_id) * FROM price_updates)
