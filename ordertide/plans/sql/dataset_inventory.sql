-- Rows, columns and column names of every raw extract.
SELECT 'raw_customers' AS table_name, count(*) AS row_count, 5 AS column_count, 'customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state' AS column_names FROM raw_customers
UNION ALL
SELECT 'raw_geolocation' AS table_name, count(*) AS row_count, 5 AS column_count, 'geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state' AS column_names FROM raw_geolocation
UNION ALL
SELECT 'raw_order_items' AS table_name, count(*) AS row_count, 7 AS column_count, 'order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value' AS column_names FROM raw_order_items
UNION ALL
SELECT 'raw_order_payments' AS table_name, count(*) AS row_count, 5 AS column_count, 'order_id,payment_sequential,payment_type,payment_installments,payment_value' AS column_names FROM raw_order_payments
UNION ALL
SELECT 'raw_order_reviews' AS table_name, count(*) AS row_count, 7 AS column_count, 'review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp' AS column_names FROM raw_order_reviews
UNION ALL
SELECT 'raw_orders' AS table_name, count(*) AS row_count, 8 AS column_count, 'order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date' AS column_names FROM raw_orders
UNION ALL
SELECT 'raw_products' AS table_name, count(*) AS row_count, 9 AS column_count, 'product_id,product_category_name,product_name_length,product_description_length,product_photos_qty,product_weight_g,product_length_cm,product_height_cm,product_width_cm' AS column_names FROM raw_products
UNION ALL
SELECT 'raw_sellers' AS table_name, count(*) AS row_count, 4 AS column_count, 'seller_id,seller_zip_code_prefix,seller_city,seller_state' AS column_names FROM raw_sellers
