-- Newest successful capture per request (status 200 with a non-empty body or content).
SELECT capture_id, request_id, site, locale, method, url, request_body, referer, status, content_type,
       final_url, body, content, fetched_at, seq
FROM (
  SELECT DISTINCT * FROM captures
  WHERE status = 200 AND ((body IS NOT NULL AND length(body) > 0) OR content IS NOT NULL)
)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY seq DESC, capture_id DESC) = 1
