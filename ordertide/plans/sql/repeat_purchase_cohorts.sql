-- Persons per month of first purchase, and how many bought again within 90 days.
WITH ids AS (SELECT DISTINCT customer_unique_id, customer_id FROM stg_customers),
po AS (
    SELECT ids.customer_unique_id, o.order_id, min(o.order_purchase_timestamp) AS t
    FROM ids JOIN stg_orders AS o ON ids.customer_id = o.customer_id
    WHERE o.order_id IS NOT NULL GROUP BY 1, 2 HAVING min(o.order_purchase_timestamp) IS NOT NULL
),
ranked AS (SELECT customer_unique_id, t, row_number() OVER (PARTITION BY customer_unique_id ORDER BY t) AS k FROM po),
pp AS (
    SELECT customer_unique_id, min(t) AS f, min(CASE WHEN k = 2 THEN t END) AS s FROM ranked GROUP BY 1
)
SELECT strftime(f, '%Y-%m') AS cohort_month, count(*) AS persons,
       count(*) FILTER (WHERE s IS NOT NULL AND s <= f + INTERVAL 2160 HOUR) AS repeat_persons,
       CAST(((2 * count(*) FILTER (WHERE s IS NOT NULL AND s <= f + INTERVAL 2160 HOUR) * 10000 + count(*)) // (2 * count(*))) / 10000 AS DECIMAL(10,4)) AS repeat_rate
FROM pp GROUP BY 1
