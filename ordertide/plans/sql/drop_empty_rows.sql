-- Raw items with at least one non-NULL column.
SELECT * FROM raw_order_items
WHERE NOT (order_id IS NULL AND order_item_id IS NULL AND product_id IS NULL AND seller_id IS NULL
           AND shipping_limit_date IS NULL AND price IS NULL AND freight_value IS NULL)
