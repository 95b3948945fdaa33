-- Share of delivered orders that arrived late, per seller state.
SELECT i.seller_state, count(DISTINCT i.order_id) AS orders,
       count(DISTINCT CASE WHEN o.delivery_status IN ('on_time', 'late') THEN i.order_id END) AS delivered_orders,
       count(DISTINCT CASE WHEN o.delivery_status = 'late' THEN i.order_id END) AS late_orders,
       CAST(CASE WHEN count(DISTINCT CASE WHEN o.delivery_status IN ('on_time', 'late') THEN i.order_id END) > 0 THEN
            ((2 * count(DISTINCT CASE WHEN o.delivery_status = 'late' THEN i.order_id END) * 10000
              + count(DISTINCT CASE WHEN o.delivery_status IN ('on_time', 'late') THEN i.order_id END))
             // (2 * count(DISTINCT CASE WHEN o.delivery_status IN ('on_time', 'late') THEN i.order_id END))) / 10000
       END AS DECIMAL(10,4)) AS late_rate
FROM int_order_items_enriched AS i JOIN int_orders_enriched AS o ON i.order_id = o.order_id
GROUP BY i.seller_state
