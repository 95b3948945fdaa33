-- Share of handed-over item rows that reached the carrier after their
-- shipping limit, per seller and purchase month.
WITH po AS (
    SELECT order_id, min(order_delivered_carrier_date) AS carrier,
           strftime(min(order_purchase_timestamp), '%Y-%m') AS order_month
    FROM stg_orders GROUP BY 1
), r AS (
    SELECT i.seller_id, po.order_month, po.carrier IS NOT NULL AS handed,
           po.carrier IS NOT NULL AND i.shipping_limit_date IS NOT NULL AND po.carrier > i.shipping_limit_date AS late
    FROM stg_order_items AS i JOIN po ON i.order_id = po.order_id
)
SELECT seller_id, order_month, count(*) AS items, count(*) FILTER (WHERE handed) AS handed_over,
       count(*) FILTER (WHERE late) AS late_handoffs,
       CAST(CASE WHEN count(*) FILTER (WHERE handed) > 0 THEN
            ((2 * count(*) FILTER (WHERE late) * 10000 + count(*) FILTER (WHERE handed)) // (2 * count(*) FILTER (WHERE handed))) / 10000
       END AS DECIMAL(10,4)) AS late_handoff_rate
FROM r GROUP BY 1, 2
