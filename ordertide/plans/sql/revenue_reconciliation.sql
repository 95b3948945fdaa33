-- Total sales value per published table, and the value of orphan items.
WITH dated AS (SELECT i.item_total FROM int_order_items_enriched AS i LEFT JOIN int_orders_enriched USING (order_id)),
bought AS (SELECT i.item_total FROM int_customers_geo JOIN int_orders_enriched USING (customer_id) JOIN int_order_items_enriched AS i USING (order_id)),
totals AS (
    SELECT 'fact_order_items' AS table_name, sum(item_total) AS v FROM fact_order_items
    UNION ALL SELECT 'mart_orders', sum(total_revenue) FROM mart_orders
    UNION ALL SELECT 'mart_customer', sum(item_total) FROM bought
    UNION ALL SELECT unnest(['mart_product', 'mart_seller']), (SELECT sum(item_total) FROM dated)
)
SELECT table_name, CAST(v AS DECIMAL(38,2)) AS total_value,
       (SELECT CAST(sum(i.item_total) AS DECIMAL(38,2)) FROM int_order_items_enriched AS i
        WHERE NOT EXISTS (SELECT 1 FROM stg_orders AS o WHERE o.order_id = i.order_id)) AS orphan_value
FROM totals
