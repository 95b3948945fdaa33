-- Dates and amounts that staging turns into NULL.
WITH v AS (
    SELECT 'raw_orders' AS table_name, unnest([
        {'c': 'order_purchase_timestamp', 'v': order_purchase_timestamp}, {'c': 'order_approved_at', 'v': order_approved_at},
        {'c': 'order_delivered_carrier_date', 'v': order_delivered_carrier_date}, {'c': 'order_delivered_customer_date', 'v': order_delivered_customer_date},
        {'c': 'order_estimated_delivery_date', 'v': order_estimated_delivery_date}]) AS x, true AS is_date FROM raw_orders
    UNION ALL SELECT 'raw_order_items', {'c': 'shipping_limit_date', 'v': shipping_limit_date}, true FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', unnest([{'c': 'price', 'v': price}, {'c': 'freight_value', 'v': freight_value}]), false FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', {'c': 'payment_value', 'v': payment_value}, false FROM raw_order_payments
    UNION ALL SELECT 'raw_order_reviews', unnest([
        {'c': 'review_creation_date', 'v': review_creation_date}, {'c': 'review_answer_timestamp', 'v': review_answer_timestamp}]), true FROM raw_order_reviews
)
SELECT table_name, x.c AS column_name, x.v AS value, count(*) AS row_count
FROM (SELECT *, trim(x.v, E' \t\n\r\f\x0b') AS t FROM v WHERE x.v IS NOT NULL) AS s
WHERE CASE WHEN is_date THEN NOT regexp_full_match(t, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?') OR try_cast(t AS TIMESTAMP) IS NULL
           ELSE NOT regexp_full_match(t, '[+-]?(\d+[.]?\d*|[.]\d+)') OR try_cast(t AS DECIMAL(18,2)) IS NULL END
GROUP BY 1, 2, 3
