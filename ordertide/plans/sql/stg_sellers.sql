-- Staged sellers: empty rows and exact repeats dropped, seller key stripped
-- and upper-cased, empty text nulled.
SELECT nullif(upper(regexp_replace(seller_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')), '') AS seller_id,
       seller_zip_code_prefix, nullif(seller_city, '') AS seller_city, nullif(seller_state, '') AS seller_state
FROM (SELECT DISTINCT * FROM raw_sellers
      WHERE NOT (seller_id IS NULL AND seller_zip_code_prefix IS NULL AND seller_city IS NULL
                 AND seller_state IS NULL)) AS kept
