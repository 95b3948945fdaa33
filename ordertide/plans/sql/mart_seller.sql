-- Monthly seller performance; delivery days and late rows per item row.
SELECT oi.seller_id, oi.seller_city, oi.seller_state, CAST(year(o.order_purchase_timestamp) AS BIGINT) AS order_year,
       strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month,
       count(DISTINCT oi.order_id) AS total_orders, CAST(sum(oi.item_total) AS DECIMAL(38,2)) AS total_gmv,
       CAST(CASE WHEN count(oi.price) > 0 THEN
            sign(sum(oi.price)) * ((2 * abs(CAST(sum(oi.price) * 100 AS HUGEINT)) + count(oi.price)) // (2 * count(oi.price))) / 100
            END AS DECIMAL(38,2)) AS avg_item_price,
       CAST(CASE WHEN count(o.actual_delivery_days) > 0 THEN
            sign(sum(o.actual_delivery_days)) * ((2 * abs(sum(o.actual_delivery_days)) * 10 + count(o.actual_delivery_days)) // (2 * count(o.actual_delivery_days))) / 10
            END AS DOUBLE) AS avg_delivery_days,
       count(*) FILTER (WHERE o.delivery_status = 'late') AS late_orders
FROM int_order_items_enriched AS oi
LEFT JOIN int_orders_enriched AS o ON oi.order_id = o.order_id
GROUP BY 1, 2, 3, 4, 5
