-- Each shop's price level by day, from the price ratios of products that two days in a row hold.
WITH days AS (
  SELECT site, CAST(snapshot_at AS DATE) AS day, max(snapshot_at) AS snapshot_at FROM catalog_snapshots GROUP BY 1, 2),
steps AS (SELECT site, day, lag(day) OVER (PARTITION BY site ORDER BY day) AS before FROM days),
held AS (
  SELECT site, day, url, TRY_CAST(price AS DECIMAL(18,2)) AS price FROM catalog_snapshots JOIN days USING (site, snapshot_at)
  QUALIFY row_number() OVER (PARTITION BY site, day, url ORDER BY entry_id DESC) = 1),
moves AS (
  SELECT s.site, s.day, count(e.url) AS products, coalesce(avg(ln(CAST(l.price AS DOUBLE) / CAST(e.price AS DOUBLE))), 0) AS move
  FROM steps s LEFT JOIN held l ON l.site = s.site AND l.day = s.day AND l.price > 0
  LEFT JOIN held e ON e.site = s.site AND e.day = s.before AND e.url = l.url AND e.price > 0
  GROUP BY 1, 2)
SELECT site, day, products, exp(move) AS change, 100 * exp(sum(move) OVER (PARTITION BY site ORDER BY day)) AS price_index FROM moves
