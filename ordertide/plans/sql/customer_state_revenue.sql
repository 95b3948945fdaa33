-- Orders, persons and revenue per customer state.
WITH st AS (SELECT customer_id, min(customer_state) AS customer_state FROM stg_customers GROUP BY 1),
lo AS (SELECT m.order_id, m.customer_id, m.total_revenue, st.customer_state FROM mart_orders AS m LEFT JOIN st ON m.customer_id = st.customer_id),
ps AS (
    SELECT lo.customer_state, count(DISTINCT c.customer_unique_id) AS persons
    FROM (SELECT DISTINCT customer_state, customer_id FROM lo) AS lo JOIN stg_customers AS c ON lo.customer_id = c.customer_id
    GROUP BY 1
),
s AS (SELECT customer_state, count(DISTINCT order_id) AS orders, CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue FROM lo GROUP BY 1)
SELECT s.customer_state, s.orders, coalesce(ps.persons, 0) AS persons, s.revenue,
       CAST(CASE WHEN s.orders > 0 THEN sign(s.revenue) * ((2 * abs(CAST(s.revenue * 100 AS HUGEINT)) + s.orders) // (2 * s.orders)) / 100 END AS DECIMAL(38,2)) AS avg_order_value
FROM s LEFT JOIN ps ON s.customer_state IS NOT DISTINCT FROM ps.customer_state
