-- Staged customers: empty rows and exact repeats dropped, customer key
-- stripped and upper-cased, empty text nulled.
SELECT nullif(upper(regexp_replace(customer_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')), '') AS customer_id,
       nullif(customer_unique_id, '') AS customer_unique_id, customer_zip_code_prefix,
       nullif(customer_city, '') AS customer_city, nullif(customer_state, '') AS customer_state
FROM (SELECT DISTINCT * FROM raw_customers
      WHERE NOT (customer_id IS NULL AND customer_unique_id IS NULL AND customer_zip_code_prefix IS NULL
                 AND customer_city IS NULL AND customer_state IS NULL)) AS kept
