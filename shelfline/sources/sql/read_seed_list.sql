-- Distinct seed URLs per shop: trimmed, scheme and host lower-cased, host equal to the shop's host.
WITH t AS (
  SELECT line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS l FROM seed_lines
), u AS (
  SELECT line_no,
         CASE WHEN regexp_matches(l, '^[A-Za-z][A-Za-z0-9+.-]*://')
              THEN lower(regexp_extract(l, '^([A-Za-z][A-Za-z0-9+.-]*://)([^/?#]*)', 1))
                   || lower(regexp_extract(l, '^([A-Za-z][A-Za-z0-9+.-]*://)([^/?#]*)', 2))
                   || regexp_extract(l, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(.*)$', 1)
              ELSE l END AS url
  FROM t WHERE l <> ''
), h AS (
  SELECT line_no, url,
         lower(regexp_replace(regexp_replace(regexp_extract(url, '://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) AS host
  FROM u
), s AS (
  SELECT site, lower(regexp_replace(regexp_replace(regexp_extract(base_url, '://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', '')) AS host
  FROM shops
)
SELECT s.site, h.url, min(h.line_no) AS line_no, count(*) AS lines
FROM h JOIN s ON h.host = s.host
GROUP BY s.site, h.url
