-- URL texts that collide when lower-cased with trailing spaces removed.
SELECT site, url_key, list_sort(list(DISTINCT url)) AS urls, count(*) AS row_count
FROM (SELECT site, url, regexp_replace(lower(url), ' +$', '') AS url_key FROM stored_products)
GROUP BY site, url_key
HAVING count(DISTINCT url) >= 2
