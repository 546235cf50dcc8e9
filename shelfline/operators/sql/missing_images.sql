-- Claimed image paths absent from the image store, with the earliest claimant.
WITH c AS (
  SELECT image_path AS path, site, image_url, row_id, insert_date FROM stored_products
  WHERE image_url <> '' AND image_path <> ''
    AND image_path NOT IN (SELECT path FROM image_store)
)
SELECT path,
       arg_min(site, (insert_date, row_id)) AS site,
       arg_min(image_url, (insert_date, row_id)) AS image_url,
       arg_min(row_id, (insert_date, row_id)) AS row_id,
       count(DISTINCT image_url) AS claims
FROM c GROUP BY path
