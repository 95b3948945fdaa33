-- Monthly product sales with one revenue rank over all product-months.
SELECT *, CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS BIGINT) AS revenue_rank
FROM (
    SELECT oi.product_id, oi.product_category_name, CAST(year(o.order_purchase_timestamp) AS BIGINT) AS order_year,
           strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month,
           count(DISTINCT oi.order_id) AS total_orders, CAST(sum(oi.item_total) AS DECIMAL(38,2)) AS total_revenue,
           CAST(CASE WHEN count(oi.price) > 0 THEN
                sign(sum(oi.price)) * ((2 * abs(CAST(sum(oi.price) * 100 AS HUGEINT)) + count(oi.price)) // (2 * count(oi.price))) / 100
                END AS DECIMAL(38,2)) AS avg_price
    FROM int_order_items_enriched AS oi
    LEFT JOIN int_orders_enriched AS o ON oi.order_id = o.order_id
    GROUP BY 1, 2, 3, 4
) AS g
