-- Latest inserted copy per exact (site, url); ties by the larger row_id.
SELECT * FROM stored_products
QUALIFY row_number() OVER (PARTITION BY site, url ORDER BY insert_date DESC, row_id DESC) = 1
