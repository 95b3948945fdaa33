-- Each seller's monthly sales value against the previous calendar month.
WITH m AS (
    SELECT seller_id, strftime(order_purchase_timestamp, '%Y-%m') AS order_month, CAST(sum(item_total) AS DECIMAL(38,2)) AS gmv
    FROM int_order_items_enriched JOIN int_orders_enriched USING (order_id) WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT m.seller_id, m.order_month, m.gmv, p.gmv AS prev_gmv,
       CAST(CASE WHEN p.gmv <> 0 THEN sign(m.gmv - p.gmv) * sign(p.gmv) * ((2 * abs(CAST((m.gmv - p.gmv) * 10000 AS HUGEINT)) * 100 + abs(CAST(p.gmv * 100 AS HUGEINT))) // (2 * abs(CAST(p.gmv * 100 AS HUGEINT)))) / 100 END AS DECIMAL(38,2)) AS growth_pct
FROM m LEFT JOIN m AS p
  ON p.seller_id IS NOT DISTINCT FROM m.seller_id
 AND p.order_month = strftime(CAST(m.order_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
