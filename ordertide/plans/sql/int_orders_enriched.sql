-- Orders with calendar days to delivery, days early, and delivery status.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_customer_date, order_estimated_delivery_date,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)) AS BIGINT) AS actual_delivery_days,
       CAST(date_diff('day', CAST(order_delivered_customer_date AS DATE), CAST(order_estimated_delivery_date AS DATE)) AS BIGINT) AS early_vs_late_days,
       CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 'on_time'
            WHEN order_delivered_customer_date IS NULL THEN 'not_delivered'
            ELSE 'late' END AS delivery_status
FROM stg_orders
