-- Raw orders with exactly empty text nulled.
SELECT nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id, nullif(order_status, '') AS order_status,
       nullif(order_purchase_timestamp, '') AS order_purchase_timestamp, nullif(order_approved_at, '') AS order_approved_at,
       nullif(order_delivered_carrier_date, '') AS order_delivered_carrier_date,
       nullif(order_delivered_customer_date, '') AS order_delivered_customer_date,
       nullif(order_estimated_delivery_date, '') AS order_estimated_delivery_date
FROM raw_orders
