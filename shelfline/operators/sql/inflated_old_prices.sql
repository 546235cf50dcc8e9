-- Stated old prices above every price the product had before they were first stated.
WITH s AS (SELECT site, url, snapshot_at, TRY_CAST(price AS DECIMAL(18,2)) AS price, TRY_CAST(old_price AS DECIMAL(18,2)) AS old_price FROM catalog_snapshots),
c AS (SELECT site, url, old_price, min(snapshot_at) AS first_claimed FROM s WHERE old_price IS NOT NULL GROUP BY ALL)
SELECT c.site, c.url, c.old_price, c.first_claimed, max(s.price) AS highest_before
FROM c JOIN s ON s.site = c.site AND s.url = c.url AND s.snapshot_at < c.first_claimed
GROUP BY 1, 2, 3, 4 HAVING c.old_price > max(s.price)
