-- Runs of a person's orders less than 30 days apart.
WITH dated AS (
    SELECT c.customer_unique_id, o.order_id, min(o.order_purchase_timestamp) AS t
    FROM stg_customers AS c JOIN stg_orders AS o ON o.customer_id = c.customer_id
    WHERE c.customer_unique_id IS NOT NULL AND o.order_id IS NOT NULL GROUP BY 1, 2 HAVING t IS NOT NULL
),
marked AS (SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 30 DAY, true) AS fresh FROM dated WINDOW w AS (PARTITION BY customer_unique_id ORDER BY t)),
numbered AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY customer_unique_id ORDER BY t) AS n FROM marked)
SELECT customer_unique_id, min(t) AS began_at, max(t) AS ended_at, count(*) AS orders FROM numbered GROUP BY customer_unique_id, n
