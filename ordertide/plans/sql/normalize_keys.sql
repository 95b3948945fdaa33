-- Raw items with order, product and seller keys stripped and upper-cased.
SELECT upper(regexp_replace(order_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS order_id, order_item_id,
       upper(regexp_replace(product_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS product_id,
       upper(regexp_replace(seller_id, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS seller_id,
       shipping_limit_date, price, freight_value
FROM raw_order_items
