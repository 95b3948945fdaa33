-- Staged products: empty rows and exact repeats dropped, product key
-- stripped and upper-cased, empty text nulled.
SELECT nullif(upper(regexp_replace(product_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')), '') AS product_id,
       nullif(product_category_name, '') AS product_category_name, product_name_length,
       product_description_length, product_photos_qty, product_weight_g, product_length_cm,
       product_height_cm, product_width_cm
FROM (SELECT DISTINCT * FROM raw_products
      WHERE NOT (product_id IS NULL AND product_category_name IS NULL AND product_name_length IS NULL
                 AND product_description_length IS NULL AND product_photos_qty IS NULL AND product_weight_g IS NULL
                 AND product_length_cm IS NULL AND product_height_cm IS NULL AND product_width_cm IS NULL)) AS kept
