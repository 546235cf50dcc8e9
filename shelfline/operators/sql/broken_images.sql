-- Stored image files that are empty, too small or not referenced by any product.
SELECT path, split_part(path, '/', 2) AS site, length,
       CASE WHEN length = 0 THEN 'empty'
            WHEN length < 1024 THEN 'too_small'
            WHEN path NOT IN (SELECT image_path FROM stored_products WHERE image_path IS NOT NULL) THEN 'orphan'
       END AS reason
FROM image_store
WHERE length < 1024 OR path NOT IN (SELECT image_path FROM stored_products WHERE image_path IS NOT NULL)
