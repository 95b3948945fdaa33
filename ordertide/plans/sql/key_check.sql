-- Null and duplicate (order id, item number) keys of the raw items.
SELECT 'raw_order_items' AS table_name, 'order_id,order_item_id' AS key_columns, count(*) AS row_count,
       count(*) FILTER (WHERE order_id IS NULL OR order_item_id IS NULL) AS null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM raw_order_items) AS d) AS duplicate_keys,
       CASE WHEN count(*) FILTER (WHERE order_id IS NULL OR order_item_id IS NULL) > 0 THEN 'FAIL'
            WHEN count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM raw_order_items) AS d) > 0 THEN 'WARN'
            ELSE 'PASS' END AS status
FROM raw_order_items
