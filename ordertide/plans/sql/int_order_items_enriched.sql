-- Items with product and seller attributes and price plus freight.
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
       i.price + i.freight_value AS item_total,
       p.product_category_name, p.product_weight_g, s.seller_city, s.seller_state, s.seller_zip_code_prefix
FROM stg_order_items AS i
LEFT JOIN stg_products AS p ON i.product_id = p.product_id
LEFT JOIN stg_sellers AS s ON i.seller_id = s.seller_id
