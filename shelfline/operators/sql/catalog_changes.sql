-- Products added, removed and repriced since the shop's previous day with a snapshot.
WITH days AS (
  SELECT site, CAST(snapshot_at AS DATE) AS day, max(snapshot_at) AS snapshot_at FROM catalog_snapshots GROUP BY 1, 2),
steps AS (SELECT site, day, lag(day) OVER (PARTITION BY site ORDER BY day) AS before FROM days),
held AS (
  SELECT site, day, url, TRY_CAST(price AS DECIMAL(18,2)) AS price FROM catalog_snapshots JOIN days USING (site, snapshot_at)
  QUALIFY row_number() OVER (PARTITION BY site, day, url ORDER BY entry_id DESC) = 1),
later AS (SELECT s.site, s.day, h.url, h.price FROM steps s JOIN held h ON h.site = s.site AND h.day = s.day WHERE s.before IS NOT NULL),
earlier AS (SELECT s.site, s.day, h.url, h.price FROM steps s JOIN held h ON h.site = s.site AND h.day = s.before)
SELECT coalesce(l.site, e.site) AS site, coalesce(l.day, e.day) AS day, coalesce(l.url, e.url) AS url,
       CASE WHEN e.url IS NULL THEN 'added' WHEN l.url IS NULL THEN 'removed' ELSE 'repriced' END AS change,
       e.price AS price_before, l.price AS price_after
FROM later l FULL JOIN earlier e ON l.site = e.site AND l.day = e.day AND l.url = e.url
WHERE e.url IS NULL OR l.url IS NULL OR e.price IS DISTINCT FROM l.price
