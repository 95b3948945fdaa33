-- Revenue per order row; 0 for orders without items.
SELECT o.order_id, o.customer_id, CAST(o.order_purchase_timestamp AS DATE) AS order_date,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(38,2)) AS total_revenue, o.order_status
FROM stg_orders AS o
LEFT JOIN (SELECT order_id, sum(price + freight_value) AS revenue FROM stg_order_items GROUP BY order_id) AS r
       ON o.order_id = r.order_id
