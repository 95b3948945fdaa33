-- Staged items: empty rows and exact repeats dropped, keys stripped and
-- upper-cased, empty text nulled, the shipping date and money parsed.
WITH kept AS (
    SELECT DISTINCT * FROM raw_order_items
    WHERE NOT (order_id IS NULL AND order_item_id IS NULL AND product_id IS NULL AND seller_id IS NULL
               AND shipping_limit_date IS NULL AND price IS NULL AND freight_value IS NULL)
), keyed AS (
    SELECT nullif(upper(regexp_replace(order_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')), '') AS order_id,
           order_item_id,
           nullif(upper(regexp_replace(product_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')), '') AS product_id,
           nullif(upper(regexp_replace(seller_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')), '') AS seller_id,
           regexp_replace(shipping_limit_date, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS s,
           regexp_replace(price, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS p,
           regexp_replace(freight_value, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS f
    FROM kept
)
SELECT order_id, order_item_id, product_id, seller_id,
       CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(replace(s, 'T', ' ') AS TIMESTAMP) END AS shipping_limit_date,
       CASE WHEN regexp_full_match(p, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN try_cast(p AS DECIMAL(18,2)) END AS price,
       CASE WHEN regexp_full_match(f, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN try_cast(f AS DECIMAL(18,2)) END AS freight_value
FROM keyed
