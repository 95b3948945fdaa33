-- Items whose order exists, with order timing and the order's review score.
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id, i.price, i.freight_value,
       i.item_total, i.product_category_name, o.delivery_status, o.actual_delivery_days, pr.avg_review_score,
       CAST(o.order_purchase_timestamp AS DATE) AS order_date,
       strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month,
       CAST(year(o.order_purchase_timestamp) AS BIGINT) AS order_year
FROM int_order_items_enriched AS i
JOIN int_orders_enriched AS o ON i.order_id = o.order_id
LEFT JOIN int_payments_reviews AS pr ON i.order_id = pr.order_id
