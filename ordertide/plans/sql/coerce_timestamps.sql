-- Raw orders with the five date columns parsed.
WITH t AS (
    SELECT order_id, customer_id, order_status,
           regexp_replace(order_purchase_timestamp, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS p,
           regexp_replace(order_approved_at, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS a,
           regexp_replace(order_delivered_carrier_date, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS c,
           regexp_replace(order_delivered_customer_date, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS d,
           regexp_replace(order_estimated_delivery_date, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS e
    FROM raw_orders
)
SELECT order_id, customer_id, order_status,
       CASE WHEN regexp_full_match(p, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(replace(p, 'T', ' ') AS TIMESTAMP) END AS order_purchase_timestamp,
       CASE WHEN regexp_full_match(a, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(replace(a, 'T', ' ') AS TIMESTAMP) END AS order_approved_at,
       CASE WHEN regexp_full_match(c, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(replace(c, 'T', ' ') AS TIMESTAMP) END AS order_delivered_carrier_date,
       CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(replace(d, 'T', ' ') AS TIMESTAMP) END AS order_delivered_customer_date,
       CASE WHEN regexp_full_match(e, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_cast(replace(e, 'T', ' ') AS TIMESTAMP) END AS order_estimated_delivery_date
FROM t
