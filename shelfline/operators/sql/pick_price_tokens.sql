-- Thousands-aware prices of each update; an old price equal to the price is blanked.
WITH n AS (
  SELECT update_id, CAST(TRY_CAST(CASE WHEN regexp_extract(translate(price, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'), '[0-9.,]*[0-9][0-9.,]*', 0) = '' THEN NULL WHEN NOT regexp_matches(regexp_extract(translate(price, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'), '[0-9.,]*[0-9][0-9.,]*', 0), '[.,]') THEN regexp_extract(translate(price, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'), '[0-9.,]*[0-9][0-9.,]*', 0) WHEN regexp_matches(regexp_extract(regexp_extract(translate(price, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'), '[0-9.,]*[0-9][0-9.,]*', 0), '[.,]([0-9]*)$', 1), '^[0-9]{3}$') THEN regexp_replace(regexp_extract(translate(price, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'), '[0-9.,]*[0-9][0-9.,]*', 0), '[.,]', '', 'g') ELSE regexp_replace(regexp_replace(regexp_extract(translate(price, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'), '[0-9.,]*[0-9][0-9.,]*', 0), '[.,][0-9]*$', ''), '[.,]', '', 'g') || '.' || regexp_extract(regexp_extract(translate(price, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'), '[0-9.,]*[0-9][0-9.,]*', 0), '[.,]([0-9]*)$', 1) END AS DECIMAL(38,12)) AS DECIMAL(18,2)) AS price, CAST(TRY_CAST(CASE WHEN regexp_extract(translate(old_price, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'), '[0-9.,]*[0-9][0-9.,]*', 0) = '' THEN NULL WHEN NOT regexp_matches(regexp_extract(translate(old_price, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'), '[0-9.,]*[0-9][0-9.,]*', 0), '[.,]') THEN regexp_extract(translate(old_price, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'), '[0-9.,]*[0-9][0-9.,]*', 0) WHEN regexp_matches(regexp_extract(regexp_extract(translate(old_price, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'), '[0-9.,]*[0-9][0-9.,]*', 0), '[.,]([0-9]*)$', 1), '^[0-9]{3}$') THEN regexp_replace(regexp_extract(translate(old_price, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'), '[0-9.,]*[0-9][0-9.,]*', 0), '[.,]', '', 'g') ELSE regexp_replace(regexp_replace(regexp_extract(translate(old_price, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'), '[0-9.,]*[0-9][0-9.,]*', 0), '[.,][0-9]*$', ''), '[.,]', '', 'g') || '.' || regexp_extract(regexp_extract(translate(old_price, '٠١٢٣٤٥٦٧٨٩۰۱۲۳۴۵۶۷۸۹', '01234567890123456789'), '[0-9.,]*[0-9][0-9.,]*', 0), '[.,]([0-9]*)$', 1) END AS DECIMAL(38,12)) AS DECIMAL(18,2)) AS old_price
  FROM (SELECT DISTINCT ON (update_id) * FROM price_updates)
)
SELECT update_id, price, CASE WHEN old_price IS DISTINCT FROM price THEN old_price END AS old_price FROM n
