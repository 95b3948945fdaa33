-- Distinct orders per status and purchase month, with the month share.
WITH r AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month, order_status, order_id FROM stg_orders),
s AS (SELECT order_month, order_status, count(DISTINCT order_id) AS orders FROM r GROUP BY 1, 2),
m AS (SELECT order_month, count(DISTINCT order_id) AS n FROM r GROUP BY 1)
SELECT s.order_month, s.order_status, s.orders,
       CAST(CASE WHEN m.n > 0 THEN ((2 * s.orders * 10000 + m.n) // (2 * m.n)) / 10000 END AS DECIMAL(10,4)) AS month_share
FROM s JOIN m ON s.order_month IS NOT DISTINCT FROM m.order_month
