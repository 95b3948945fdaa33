-- Share of persons who have not bought again, by days since their first order.
WITH dated AS (
    SELECT c.customer_unique_id AS person, o.order_id, CAST(min(o.order_purchase_timestamp) AS DATE) AS day
    FROM stg_customers AS c JOIN stg_orders AS o ON o.customer_id = c.customer_id
    WHERE c.customer_unique_id IS NOT NULL AND o.order_id IS NOT NULL GROUP BY 1, 2 HAVING day IS NOT NULL
),
sorted AS (SELECT person, list_sort(list(day)) AS d FROM dated GROUP BY 1),
waits AS (SELECT coalesce(d[2], (SELECT max(day) FROM dated)) - d[1] AS days, len(d) > 1 AS back FROM sorted)
SELECT days, at_risk, returned, product(1 - returned / at_risk) OVER (ORDER BY days) AS share_waiting
FROM (
    SELECT days, (SELECT count(*) FROM waits AS w WHERE w.days >= x.days) AS at_risk, count(*) FILTER (WHERE back) AS returned
    FROM waits AS x GROUP BY days
) AS r WHERE returned > 0
