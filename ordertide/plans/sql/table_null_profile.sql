-- Rows, columns and NULL cells of each raw extract, with the NULL share
-- of all cells rounded half-up to 2 places.
WITH p AS (
SELECT 'raw_orders' AS table_name, count(*) AS row_count, 8 AS column_count, count(*) FILTER (WHERE order_id IS NULL) + count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE order_status IS NULL) + count(*) FILTER (WHERE order_purchase_timestamp IS NULL) + count(*) FILTER (WHERE order_approved_at IS NULL) + count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) + count(*) FILTER (WHERE order_delivered_customer_date IS NULL) + count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS null_cells FROM raw_orders
UNION ALL
SELECT 'raw_order_items' AS table_name, count(*) AS row_count, 7 AS column_count, count(*) FILTER (WHERE order_id IS NULL) + count(*) FILTER (WHERE order_item_id IS NULL) + count(*) FILTER (WHERE product_id IS NULL) + count(*) FILTER (WHERE seller_id IS NULL) + count(*) FILTER (WHERE shipping_limit_date IS NULL) + count(*) FILTER (WHERE price IS NULL) + count(*) FILTER (WHERE freight_value IS NULL) AS null_cells FROM raw_order_items
UNION ALL
SELECT 'raw_order_payments' AS table_name, count(*) AS row_count, 5 AS column_count, count(*) FILTER (WHERE order_id IS NULL) + count(*) FILTER (WHERE payment_sequential IS NULL) + count(*) FILTER (WHERE payment_type IS NULL) + count(*) FILTER (WHERE payment_installments IS NULL) + count(*) FILTER (WHERE payment_value IS NULL) AS null_cells FROM raw_order_payments
UNION ALL
SELECT 'raw_order_reviews' AS table_name, count(*) AS row_count, 7 AS column_count, count(*) FILTER (WHERE review_id IS NULL) + count(*) FILTER (WHERE order_id IS NULL) + count(*) FILTER (WHERE review_score IS NULL) + count(*) FILTER (WHERE review_comment_title IS NULL) + count(*) FILTER (WHERE review_comment_message IS NULL) + count(*) FILTER (WHERE review_creation_date IS NULL) + count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS null_cells FROM raw_order_reviews
UNION ALL
SELECT 'raw_customers' AS table_name, count(*) AS row_count, 5 AS column_count, count(*) FILTER (WHERE customer_id IS NULL) + count(*) FILTER (WHERE customer_unique_id IS NULL) + count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) + count(*) FILTER (WHERE customer_city IS NULL) + count(*) FILTER (WHERE customer_state IS NULL) AS null_cells FROM raw_customers
UNION ALL
SELECT 'raw_products' AS table_name, count(*) AS row_count, 9 AS column_count, count(*) FILTER (WHERE product_id IS NULL) + count(*) FILTER (WHERE product_category_name IS NULL) + count(*) FILTER (WHERE product_name_length IS NULL) + count(*) FILTER (WHERE product_description_length IS NULL) + count(*) FILTER (WHERE product_photos_qty IS NULL) + count(*) FILTER (WHERE product_weight_g IS NULL) + count(*) FILTER (WHERE product_length_cm IS NULL) + count(*) FILTER (WHERE product_height_cm IS NULL) + count(*) FILTER (WHERE product_width_cm IS NULL) AS null_cells FROM raw_products
UNION ALL
SELECT 'raw_sellers' AS table_name, count(*) AS row_count, 4 AS column_count, count(*) FILTER (WHERE seller_id IS NULL) + count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) + count(*) FILTER (WHERE seller_city IS NULL) + count(*) FILTER (WHERE seller_state IS NULL) AS null_cells FROM raw_sellers
UNION ALL
SELECT 'raw_geolocation' AS table_name, count(*) AS row_count, 5 AS column_count, count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) + count(*) FILTER (WHERE geolocation_lat IS NULL) + count(*) FILTER (WHERE geolocation_lng IS NULL) + count(*) FILTER (WHERE geolocation_city IS NULL) + count(*) FILTER (WHERE geolocation_state IS NULL) AS null_cells FROM raw_geolocation
)
SELECT table_name, row_count, column_count, null_cells,
       CAST(CASE WHEN row_count * column_count > 0 THEN ((2 * null_cells * 10000 + row_count * column_count) // (2 * row_count * column_count)) / 100 END AS DECIMAL(5,2)) AS null_cell_pct
FROM p
