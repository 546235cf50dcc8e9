-- Captures whose requested host is the shop's domain (base host without 'www.') or a subdomain of it.
WITH c AS (
  SELECT DISTINCT ON (capture_id) capture_id, site, url,
         lower(regexp_replace(regexp_replace(regexp_extract(url, '://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) AS host
  FROM captures
), d AS (
  SELECT site, regexp_replace(lower(regexp_replace(regexp_replace(regexp_extract(base_url, '://([^/?#]*)', 1), '^.*@', ''),
                                                   ':[0-9]*$', '')), '^www[.]', '') AS domain
  FROM shops
)
SELECT c.capture_id, c.site, c.url, c.host FROM c JOIN d ON c.site = d.site
WHERE c.host = d.domain OR ends_with(c.host, '.' || d.domain)
