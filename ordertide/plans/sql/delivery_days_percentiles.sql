-- Exact nearest-rank delivery-day percentiles per customer state.
WITH v AS (
    SELECT order_id, min(CASE WHEN delivery_status IN ('on_time', 'late') THEN actual_delivery_days END) AS days,
           min(customer_id) AS customer_id
    FROM int_orders_enriched WHERE order_id IS NOT NULL GROUP BY 1
),
st AS (SELECT customer_id, min(customer_state) AS customer_state FROM stg_customers GROUP BY 1),
r AS (
    SELECT st.customer_state, v.days,
           row_number() OVER (PARTITION BY st.customer_state ORDER BY v.days) AS k,
           count(*) OVER (PARTITION BY st.customer_state) AS n
    FROM v LEFT JOIN st ON v.customer_id = st.customer_id WHERE v.days IS NOT NULL
)
SELECT customer_state, max(n) AS n,
       CAST(min(CASE WHEN k = (n + 1) // 2 THEN days END) AS BIGINT) AS p50,
       CAST(min(CASE WHEN k = (9 * n + 9) // 10 THEN days END) AS BIGINT) AS p90,
       min(days) AS min_days, max(days) AS max_days
FROM r GROUP BY 1
