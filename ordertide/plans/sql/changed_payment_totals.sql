-- Paid totals as they are, and as they were when payments met reviews before the sum.
WITH new AS (
    SELECT k.order_id, k.customer_id, CAST(sum(p.payment_value) AS DECIMAL(38,2)) AS paid
    FROM (SELECT DISTINCT order_id, customer_id FROM stg_orders) AS k JOIN stg_order_payments AS p ON p.order_id = k.order_id GROUP BY 1, 2
),
combined AS (
    SELECT o.order_id, o.customer_id, CAST(sum(p.payment_value) AS DECIMAL(38,2)) AS paid
    FROM stg_orders AS o JOIN stg_order_payments AS p ON p.order_id = o.order_id LEFT JOIN stg_order_reviews AS r ON r.order_id = o.order_id
    GROUP BY 1, 2
)
SELECT n.order_id, n.customer_id, n.paid AS total_paid, c.paid AS old_total_paid,
       (SELECT count(*) FROM stg_orders AS o WHERE o.order_id = n.order_id AND o.customer_id IS NOT DISTINCT FROM n.customer_id) AS order_rows,
       (SELECT count(*) FROM stg_order_reviews AS r WHERE r.order_id = n.order_id) AS review_rows
FROM new AS n JOIN combined AS c ON c.order_id = n.order_id AND c.customer_id IS NOT DISTINCT FROM n.customer_id
WHERE n.paid <> c.paid
