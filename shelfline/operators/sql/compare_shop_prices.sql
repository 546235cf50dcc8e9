-- Offers of different shops whose names share at least 4 of 5 words, by comparing all of them.
WITH latest AS (SELECT site, max(snapshot_at) AS snapshot_at FROM catalog_snapshots GROUP BY site),
offers AS (
  SELECT site, url, TRY_CAST(price AS DECIMAL(18,2)) AS price, list_distinct(regexp_extract_all(lower(name), '[\p{L}\p{M}\p{Nd}]+')) AS words
  FROM catalog_snapshots JOIN latest USING (site, snapshot_at)
  QUALIFY row_number() OVER (PARTITION BY site, url ORDER BY entry_id DESC) = 1),
pairs AS (
  SELECT a.site AS site_a, a.url AS url_a, b.site AS site_b, b.url AS url_b, a.price AS price_a, b.price AS price_b,
         len(list_intersect(a.words, b.words)) AS shared, len(a.words) + len(b.words) AS total
  FROM offers a JOIN offers b ON a.site < b.site)
SELECT site_a, url_a, site_b, url_b, shared / (total - shared) AS similarity, price_a, price_b,
       CASE WHEN price_a < price_b THEN site_a WHEN price_a > price_b THEN site_b END AS cheaper_site
FROM pairs WHERE shared > 0 AND 5 * shared >= 4 * (total - shared)
